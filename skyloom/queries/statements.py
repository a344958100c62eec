"""Reference DuckDB SQL statements that the query results are tested against."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    return sorted(path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql`, prepending its transitive `-- uses:` dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for dependency in " ".join(
                re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
            ).split():
                load_with_dependencies(dependency)
            sql_by_name[cte_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} as materialized (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"with {ctes}\nselect * from {name}"
