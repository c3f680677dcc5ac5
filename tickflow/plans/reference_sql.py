"""Reference SQL stating what each batch query returns, for DuckDB.

The statements run over the landed tables registered as views under their
own names. They are a test oracle only: the queries themselves run on Spark.
Shared definitions live in files starting with an underscore and are
spliced in where a statement names them in braces.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _part(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().split("\n", 1)[1].strip()


def statement(name: str) -> str:
    """The reference SQL of one query, with shared definitions spliced in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("counted", "moves", "payloads", "arrival"):
        if "{" + part + "}" in text:
            text = text.replace("{" + part + "}", _part(part))
    if "{stat_messages}" in text:
        text = text.replace("{stat_messages}", _messages("stat_messages", "stats", object_allowed=True))
    if "{zscore_messages}" in text:
        text = text.replace("{zscore_messages}", _messages("zscore_messages", "zscores", object_allowed=False))
    return text


def _messages(table: str, body: str, object_allowed: bool) -> str:
    object_case = f"WHEN 'OBJECT' THEN [json_extract(obj, '$.{body}')]" if object_allowed else ""
    return (_part("messages").replace("{table}", table).replace("{body}", body)
            .replace("{object_case}", object_case))


def statements() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
