"""DuckDB statements that give the same rows as the queries, over views named after the tables."""

import re
from importlib.resources import files

_SQL_FOLDER = files("riskframe.queries") / "sql"


def load_equivalent_sql(name: str) -> str:
    """The statement of ``sql/<name>.sql``, with those that its ``-- uses:`` lines name as CTEs."""
    text = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    uses = ", ".join(re.findall(r"^-- uses: (.+)$", text, re.MULTILINE))
    if not uses:
        return text
    parts = ",\n".join(
        f"{part} AS (\n{load_equivalent_sql(part)})" for part in uses.split(", ")
    )
    return f"WITH {parts}\nSELECT * FROM (\n{text})\n"


def has_equivalent_sql(name: str) -> bool:
    """Whether there is a statement of that name."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()
