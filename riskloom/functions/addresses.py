"""Parse IPv4 addresses into integers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

ADDRESS_COUNT = 2**32

_OCTET = "(?:[0-9]{1,2}+|[01][0-9][0-9]|2[0-4][0-9]|25[0-5])"
_IPV4_PATTERN = rf"\A *+{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET} *+\z"
_DECIMAL_PATTERN = r"\A *+[0-9]++(?:\.[0-9]++)? *+\z"
_LENIENT_OCTET = " *+[+-]?+[0-9]{1,9}+ *+"
_LENIENT_IPV4_PATTERN = (
    rf"\A{_LENIENT_OCTET}\.{_LENIENT_OCTET}\.{_LENIENT_OCTET}\.{_LENIENT_OCTET}\z"
)


def parse_ipv4(column: str) -> Column:
    """Parse a dotted-quad or decimal address, truncating any fraction; return null if invalid."""
    int_part = f"try_cast(substring_index({column}, '.', 1) AS bigint)"
    return expr(f"""CASE
            WHEN {column} RLIKE r'{_IPV4_PATTERN}' THEN {_ipv4_to_long_sql(column)}
            WHEN {column} RLIKE r'{_DECIMAL_PATTERN}' THEN IF({int_part} < {ADDRESS_COUNT}, {int_part}, NULL)
        END""")


def parse_ipv4_lenient(column: str) -> Column:
    """Parse four dotted integers without octet range checks, as legacy lookups did, or return null."""
    return expr(
        f"IF({column} RLIKE r'{_LENIENT_IPV4_PATTERN}', {_ipv4_to_long_sql(column)}, NULL)"
    )


def _ipv4_to_long_sql(column: str) -> str:
    return " + ".join(
        f"bigint(substring_index(substring_index({column}, '.', {position}), '.', -1)) * {weight}"
        for position, weight in enumerate((2**24, 2**16, 2**8, 1), start=1)
    )
