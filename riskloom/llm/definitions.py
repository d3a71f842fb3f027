"""Independent DuckDB SQL reference queries for three of the jobs. They assume unique ids."""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


WORDS_OUTSIDE_REPEATS = _read_sql("words_outside_repeats")
NEAR_DUPLICATE_GROUPS = _read_sql("near_duplicate_groups")
URL_VERDICTS = _read_sql("url_verdicts")
