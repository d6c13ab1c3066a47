"""Group near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact verification.

No step materialises all pairs in a bucket:

1. Documents are deduplicated by shingle set.
2. The most central member of each shared LSH bucket becomes its *pivot*. All buckets of a pivot form its
   *neighbourhood*, so a text is shuffled once per pivot rather than once per band.
3. Tasks prune and verify the candidates in a neighbourhood and emit one link per member. A large
   neighbourhood is split across tasks with the pivot replicated to each, which resolves a cluster of near
   duplicates in linear time.
4. Members of a large neighbourhood that are not connected to the pivot are *unattached*. An exact prefix
   filter assigns members to *candidate groups* by how they differ from the pivot, so that every similar pair
   shares a group. Groups with an unattached member are verified block by block, so no link is lost.
5. The connected components of the links are the duplicate groups.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.batches import arrow_schema, map_texts, slice_batches, to_utf8_bytes
from riskframe.llm.components import connected_components
from riskframe.llm.corpus import (
    DOC_KEY_TYPE,
    join_on_doc_key,
    select_keyed_rows,
    select_keyed_texts,
)
from riskframe.llm.minhash import MinHasher, hash_shingles
from riskframe.llm.shuffles import (
    SALT_COLUMN,
    salted_left_join,
    get_shuffle_partitions,
    checkpoint_and_release_shuffles,
    checkpoint_with_salt,
    with_group_aggregates,
)

# Member weight is shingle count plus signature weight. A task holds one pivot block or two candidate group blocks.
SIGNATURE_WEIGHT = 512
PIVOT_BLOCK_WEIGHT = 2**16
CIRCLE_BLOCK_WEIGHT = 2**18

_MEMBER_SCHEMA = f"""pivot {DOC_KEY_TYPE}, doc_key {DOC_KEY_TYPE}, linked_to bigint, attached boolean,
    n_shingles bigint, text binary, beyond_pivot array<bigint>"""


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Two documents are linked when the Jaccard similarity of their word shingles is at least ``threshold``.
    Every link is verified on the full shingle sets; see ``MinHasher`` for the false negative probability.
    ``component_id`` is the minimum id in the connected component, and that document is marked ``kept``.

    A null or blank text has no shingles and is never linked. Rows that share an id form a single node,
    which can be linked through any of their texts. A row with a null id is never linked, has a null
    component and is kept.
    """
    hasher = MinHasher(threshold, shingle_words, miss_probability)
    return _assign_duplicate_groups(docs, hasher).select(
        "doc_key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return the original rows that ``find_near_duplicate_groups`` keeps, deduplicated by id and text."""
    hasher = MinHasher(threshold, shingle_words, miss_probability)
    duplicate_keys = checkpoint_and_release_shuffles(
        _assign_duplicate_groups(docs, hasher)
        .filter("NOT kept")
        .select("doc_key")
        .distinct()
    )
    keyed_docs = select_keyed_rows(docs).dropDuplicates(["doc_key"])
    return join_on_doc_key(keyed_docs, duplicate_keys, "left_anti").select("document.*")


def _assign_duplicate_groups(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    texts = select_keyed_texts(docs)
    sketch_schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = map_texts(
        texts, partial(_compute_sketch, hasher), sketch_schema, keep=["doc_key"]
    )
    can_link = F.expr("n_shingles > 0 AND doc_key.doc_id IS NOT NULL")
    sketches = checkpoint_with_salt(
        sketches.withColumn("digest", F.when(can_link, F.col("digest")))
    )
    distinct_sets = checkpoint_with_salt(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_key").alias("doc_key"), F.first("buckets").alias("buckets"))
    )

    members = checkpoint_with_salt(
        _link_pivot_neighbourhoods(
            _build_pivot_neighbourhoods(distinct_sets), texts, hasher
        )
    )
    links = members.selectExpr("doc_key.doc_id AS a", "linked_to AS b")
    multi_block_members = members.filter("text IS NOT NULL")
    if not multi_block_members.filter("NOT attached").isEmpty():
        links = links.unionByName(_link_candidate_groups(multi_block_members, hasher))

    nodes = distinct_sets.selectExpr("digest", "doc_key.doc_id AS node")
    components = nodes.join(connected_components(links), "node", "left")
    return (
        salted_left_join(sketches, components, "digest")
        .withColumn("component_id", F.coalesce("component", "node", "doc_key.doc_id"))
        .withColumn("kept", F.expr("doc_key.doc_id <=> component_id"))
    )


def _compute_sketch(hasher: MinHasher, text: bytes) -> tuple:
    hashes = np.sort(hash_shingles(hasher.shingles(text)))
    return (
        len(hashes),
        xxhash.xxh3_128_digest(hashes.tobytes()),
        hasher.buckets(hasher.signature(hashes)),
    )


def _build_pivot_neighbourhoods(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and member, with the neighbourhood's ``total_weight``.

    The source text of a duplicate cluster falls in the cluster's bucket in most bands, so the total size of
    a member's buckets measures its centrality.
    """
    bucket_entries = distinct_sets.select(
        "doc_key", "n_shingles", SALT_COLUMN, F.explode("buckets").alias("bucket")
    )
    collisions = with_group_aggregates(
        bucket_entries, "bucket", having="size > 1", size="count(*)"
    )
    with_centrality = collisions.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("doc_key"))
    )
    with_pivot = with_group_aggregates(
        checkpoint_with_salt(with_centrality),
        "bucket",
        pivot="min(struct(-centrality, doc_key)).doc_key",
    )
    members = checkpoint_with_salt(
        with_pivot.select("pivot", "doc_key", "n_shingles").distinct()
    )
    return with_group_aggregates(
        members, "pivot", total_weight=f"sum(n_shingles + {SIGNATURE_WEIGHT})"
    )


def _link_pivot_neighbourhoods(
    neighbourhoods: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return linked members as ``_MEMBER_SCHEMA`` rows. Only multi-block neighbourhoods retain ``text``."""
    n_parts_expr = f"least(ceil(total_weight / {PIVOT_BLOCK_WEIGHT}), {get_shuffle_partitions(texts)})"
    part_ids_expr = f"if(doc_key = pivot, sequence(0, {n_parts_expr} - 1), array(pmod(xxhash64(doc_key), {n_parts_expr})))"
    member_texts = neighbourhoods.join(
        texts.dropDuplicates(["doc_key"]), "doc_key"
    ).select(
        "pivot",
        "doc_key",
        (F.col("n_shingles") + SIGNATURE_WEIGHT).alias("weight"),
        (F.col("total_weight") > PIVOT_BLOCK_WEIGHT).alias("is_dealt"),
        to_utf8_bytes("text").alias("text"),
        F.explode(F.expr(part_ids_expr)).alias("part"),
    )
    schema = arrow_schema(_MEMBER_SCHEMA)
    block_weight = PIVOT_BLOCK_WEIGHT

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for _, part_rows in groupby(
                _iter_records(batches), itemgetter("pivot", "part")
            )
            for pivot in [next(part_rows)]
            for block in _blocks(part_rows, block_weight)
            for member in _link_block([pivot, *block], hasher)
        )
        for block in _blocks(members, block_weight):
            yield pa.RecordBatch.from_pylist(block, schema)

    pivot_first = F.expr("doc_key != pivot")
    partitioned = member_texts.repartition("pivot", "part").sortWithinPartitions(
        "pivot", "part", pivot_first
    )
    return partitioned.mapInArrow(link_partition, _MEMBER_SCHEMA)


def _link_block(block: list[dict], hasher: MinHasher) -> Iterator[dict]:
    """Link similar members within a block. The first member must be the pivot."""
    shingle_sets = [hasher.shingles(member["text"]) for member in block]
    labels = hasher.connect(shingle_sets, np.arange(len(block)))
    for member, shingles, label, min_id in zip(
        block, shingle_sets, labels, _min_ids_by_label(block, labels), strict=True
    ):
        link_fields = {
            "linked_to": min_id,
            "attached": label == labels[0],
            "n_shingles": len(shingles),
        }
        non_pivot_hashes = hash_shingles(shingles - shingle_sets[0])
        payload_fields = (
            {"beyond_pivot": non_pivot_hashes} if member["is_dealt"] else {"text": None}
        )
        yield member | link_fields | payload_fields


def _assign_candidate_groups(
    multi_block_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per member and candidate group (``circle``).

    Any two similar members share a group in which the smaller is flagged ``is_host``. If they share shingles
    that the pivot lacks, the rarest one is in the frequency-ordered prefix of both (Xiao et al., 2008) and
    serves as the group key. Otherwise they share only pivot shingles, which bounds the size of a member's
    possible matches, and the smaller member's size is the group key. Members that are in the neighbourhood
    only because of a common passage are not assigned to any group.
    """
    p, q = threshold.as_integer_ratio()
    member_columns = ["pivot", "doc_key", "attached", "n_shingles"]
    non_pivot_members = multi_block_members.filter("doc_key != pivot")
    shingles = non_pivot_members.select(
        *member_columns, SALT_COLUMN, F.explode("beyond_pivot").alias("shingle")
    )
    keyed_shingles = shingles.withColumn("circle", F.xxhash64("pivot", "shingle"))
    with_frequency = with_group_aggregates(keyed_shingles, "circle", n="count(*)")
    rarity_rank = (
        F.row_number().over(
            Window.partitionBy("pivot", "doc_key").orderBy("n", "circle")
        )
        - 1
    )
    by_shingle = (
        with_frequency.withColumn("most_shared", F.col("n_shingles") - rarity_rank)
        .filter(f"n > 1 AND {q} * most_shared >= {p} * n_shingles")
        .selectExpr(
            *member_columns,
            "circle",
            f"{p + q} * most_shared >= {2 * p} * n_shingles AS is_host",
        )
    )
    min_size_expr = f"({p} * n_shingles + {q - 1}) div {q}"
    max_size_expr = f"least({p + q} * (n_shingles - size(beyond_pivot)) div {p} - n_shingles, n_shingles)"
    by_size = (
        non_pivot_members.filter(f"{min_size_expr} <= {max_size_expr}")
        .selectExpr(
            *member_columns,
            f"explode(sequence({min_size_expr}, {max_size_expr})) AS size",
        )
        .selectExpr(
            *member_columns,
            "xxhash64(pivot, size) AS circle",
            "size = n_shingles AS is_host",
        )
    )
    return by_shingle.unionByName(by_size)


def _assign_block_pairs(candidate_groups: DataFrame) -> DataFrame:
    """Split candidate groups into blocks and return one row per member and block pair (``meeting``).

    Every undiscovered link involves an unattached member and an ``is_host`` member. Whichever of these two
    subsets has the lower total weight fills the leading blocks, each paired with itself and all later blocks.
    ``is_guest`` flags the later block of a pair. Groups with identical members are deduplicated.
    """

    def build_weight_expr(condition: str) -> str:
        return f"sum(if({condition}, n_shingles + {SIGNATURE_WEIGHT}, 0))"

    unattached_weight = build_weight_expr("NOT attached")
    host_weight = build_weight_expr("is_host")
    with_block_counts = with_group_aggregates(
        checkpoint_with_salt(candidate_groups),
        "circle",
        having="n_members > 1 AND n_leading > 0",
        n_members="count(*)",
        roster="bit_xor(xxhash64(doc_key, is_host))",
        hosts_lead=f"{host_weight} < {unattached_weight}",
        n_leading=f"ceil(least({unattached_weight}, {host_weight}) / {CIRCLE_BLOCK_WEIGHT})",
        n_others=f"ceil(({build_weight_expr('true')} - least({unattached_weight}, {host_weight})) / {CIRCLE_BLOCK_WEIGHT})",
    )
    is_leading_expr = "if(hosts_lead, is_host, NOT attached)"
    block_expr = f"if({is_leading_expr}, pmod(xxhash64(doc_key), n_leading), n_leading + pmod(xxhash64(doc_key), n_others))"
    paired_blocks_expr = (
        f"sequence(0, n_leading + if({is_leading_expr}, n_others, 0) - 1)"
    )
    return (
        with_block_counts.drop("circle")
        .distinct()
        .selectExpr(
            "pivot",
            "doc_key",
            "roster",
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            "pivot",
            "doc_key",
            "struct(pivot, roster, sort_array(array(block, partner)) AS blocks) AS meeting",
            "block > partner AS is_guest",
        )
    )


def _link_candidate_groups(
    multi_block_members: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return the links (``a``, ``b``) missed by comparing only within pivot blocks."""
    texts = multi_block_members.select("pivot", "doc_key", "attached", "text")
    block_pairs = (
        _assign_block_pairs(
            _assign_candidate_groups(multi_block_members, hasher.threshold)
        )
        .join(texts, ["pivot", "doc_key"])
        .drop("pivot")
    )

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_pair in groupby(_iter_records(batches), itemgetter("meeting")):
            rows = list(block_pair)
            shingle_sets = [hasher.shingles(row["text"]) for row in rows]
            initial_labels = np.array(
                [-1 if row["attached"] else index for index, row in enumerate(rows)]
            )
            split = next(
                (index for index, row in enumerate(rows) if row["is_guest"]), 0
            )
            min_ids = _min_ids_by_label(
                rows, hasher.connect(shingle_sets, initial_labels, split)
            )
            yield pa.record_batch(
                {"a": [row["doc_key"]["doc_id"] for row in rows], "b": min_ids}
            )

    partitioned = block_pairs.repartition("meeting").sortWithinPartitions(
        "meeting", "is_guest"
    )
    return partitioned.mapInArrow(link_partition, "a bigint, b bigint")


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches, "text"):
        yield from batch.to_pylist()


def _blocks(members: Iterable[dict], block_weight: int) -> Iterator[list[dict]]:
    """Yield blocks of consecutive members, ending each once its total weight reaches ``block_weight``."""
    block, weight = [], 0
    for member in members:
        block.append(member)
        weight += member["weight"]
        if weight >= block_weight:
            yield block
            block, weight = [], 0
    if block:
        yield block


def _min_ids_by_label(members: list[dict], labels: np.ndarray) -> list[int]:
    """Return, for each member, the minimum document id with the same label."""
    doc_ids = [member["doc_key"]["doc_id"] for member in members]
    min_id_by_label = dict(
        sorted(zip(labels.tolist(), doc_ids, strict=True), reverse=True)
    )
    return [min_id_by_label[label] for label in labels.tolist()]
