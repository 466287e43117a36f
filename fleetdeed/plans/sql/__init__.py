"""Reference implementations of the jobs in DuckDB SQL over the input tables, used for testing.

Each file holds one SELECT. A `-- uses: a, b` line declares the files that it references as tables.
The `CLEANED(x)` and `TRIMMED(x)` macros expand to the two text normalization expressions.
"""

import re
from pathlib import Path

_SQL_MACROS = {
    "CLEANED": r"nullif(trim(regexp_replace(regexp_replace(%s, '[\x{a0}\t\r\n]', ' ', 'g'), "
    r"'[\x{200b}-\x{200d}\x{feff}]', '', 'g'), ' '), '')",
    "TRIMMED": "nullif(trim(%s, ' '), '')",
}


def build_statement(name: str, *extra_dirs: Path) -> str:
    """Build the named SQL file's query, with dependencies inlined as CTEs and macros expanded."""
    search_dirs = [*extra_dirs, Path(__file__).parent]
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = (directory / f"{cte_name}.sql" for directory in search_dirs)
        sql = next(path for path in paths if path.exists()).read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    query = f"WITH {definitions}\nSELECT * FROM {name}"
    return re.sub(
        r"(CLEANED|TRIMMED)\(([^()]+)\)",
        lambda match: _SQL_MACROS[match[1]] % match[2],
        query,
    )
