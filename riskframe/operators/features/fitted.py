"""Apply, save and load a fitted feature version."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import MissingArtifact
from riskframe.functions.sql import array_of, to_named_columns, quoted
from riskframe.operators.features.categories import Encoder
from riskframe.operators.features.steps import Codes, HashBuckets, OneHot, Step
from riskframe.operators.lookup import Lookup
from riskframe.sources.storage import read_json, write_json


@dataclass(frozen=True)
class TransformChain:
    """A sequence of fitted steps that transforms the ``source`` column into the ``output`` column."""

    source: str
    output: str
    steps: tuple[Step | Encoder, ...] = ()

    def then(self, step: Step | Encoder) -> Self:
        return replace(self, steps=(*self.steps, step))

    def apply(self, df: DataFrame, fold: str) -> tuple[DataFrame, str]:
        """Return ``df`` joined to any encoder lookup tables, and the SQL expression for the chain's output."""
        expr = quoted(self.source)
        for step_index, step in enumerate(self.steps):
            if isinstance(step, Encoder):
                encoded_col = f"_coded_{self.output}_{step_index}"
                df = step.encode(df, expr, encoded_col, fold)
                expr = quoted(encoded_col)
            else:
                expr = step.sql(expr)
        return df, expr

    @property
    def levels(self) -> list[str] | None:
        """The label of each indicator, or None if the chain does not output an indicator array."""
        outputs_array = self.steps and isinstance(self.steps[-1], OneHot | HashBuckets)
        return self.steps[-1].levels if outputs_array else None

    @property
    def inputs(self) -> dict[str, str]:
        """SQL expressions for the chain's model inputs, keyed by ``<source>`` or ``<source>__<detail>``."""
        column = quoted(self.output)
        if self.levels is not None:
            return {
                f"{self.source}__{x}": f"double({column}[{i}])"
                for i, x in enumerate(self.levels)
            }
        if self.output == self.source:
            return {self.source: column}
        return {f"{self.source}__{self.output.removeprefix(self.source + '_')}": column}


@dataclass(frozen=True)
class FittedFeatures:
    """All transforms fitted on the training data, with one chain per output column."""

    chains: tuple[TransformChain, ...]

    @property
    def names(self) -> list[str]:
        """The model input names, in the same order as ``vector``."""
        return [name for chain in self.chains for name in chain.inputs]

    @property
    def vector(self) -> str:
        """A SQL expression that assembles a transformed row's model inputs into an array of doubles."""
        return array_of(sql for chain in self.chains for sql in chain.inputs.values())

    def transform(
        self, df: DataFrame, passthrough_cols: Sequence[str], fold: str = "NULL"
    ) -> DataFrame:
        """Return ``passthrough_cols`` and one column per chain. Null numeric outputs are filled with 0.

        ``fold`` must evaluate to the row's fold for training rows and to null for all other rows. Each
        one-hot column also gets an ``<output>_level`` column with the category that it encodes.
        """
        outputs = {}
        for chain in self.chains:
            if chain.steps and isinstance(chain.steps[-1], OneHot):
                df, level = replace(chain, steps=chain.steps[:-1]).apply(df, fold)
                outputs |= {
                    f"{chain.output}_level": level,
                    chain.output: chain.steps[-1].sql(level),
                }
            else:
                df, expr = chain.apply(df, fold)
                outputs[chain.output] = (
                    expr if chain.levels else f"coalesce(double({expr}), 0D)"
                )
        return df.select(*map(quoted, passthrough_cols), *to_named_columns(**outputs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder lookup tables as Parquet, then all fitted parameters to ``features.json``."""
        chains = []
        for chain_index, chain in enumerate(self.chains):
            steps = []
            for step_index, step in enumerate(chain.steps):
                if isinstance(step, Encoder):
                    step.codes.table.write.parquet(
                        f"{path}/codes-{chain_index}-{step_index}"
                    )
                steps.append(
                    (step.step if isinstance(step, Encoder) else step).to_json()
                )
            chains.append(
                {"source": chain.source, "output": chain.output, "steps": steps}
            )
        write_json(
            spark,
            f"{path}/features.json",
            {"feature_names": self.names, "chains": chains},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load features written by ``save``. Lookup tables are read in place rather than copied."""
        metadata = read_json(spark, f"{path}/features.json")
        if metadata is None:
            raise MissingArtifact(f"no fitted features in {path}")
        chains = []
        for chain_index, chain_spec in enumerate(metadata["chains"]):
            chain = TransformChain(chain_spec["source"], chain_spec["output"])
            for step_index, step in enumerate(map(Step.from_json, chain_spec["steps"])):
                if isinstance(step, Codes):
                    codes = spark.read.parquet(
                        f"{path}/codes-{chain_index}-{step_index}"
                    )
                    chain = chain.then(
                        Encoder(step, Lookup(codes, ["_category"], stored=True))
                    )
                else:
                    chain = chain.then(step)
            chains.append(chain)
        return cls(tuple(chains))
