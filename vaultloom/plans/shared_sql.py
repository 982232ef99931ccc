"""DuckDB SQL fragments shared across plans."""

from __future__ import annotations

from collections.abc import Iterable

RUN_TIME = "TIMESTAMP '2024-04-30 12:00:00'"
PREVIOUS_DELIVERY_TIME = "TIMESTAMP '2024-04-01 00:00:00'"
AUDIT_COLUMNS = f"{RUN_TIME} AS load_dt, 's3' AS load_src"

USER_IDS = "(SELECT id FROM social_users)"
GROUP_IDS = "(SELECT id FROM social_groups)"
MATCHED_LOG = (
    f"(SELECT * FROM group_log WHERE user_id IN {USER_IDS} AND group_id IN {GROUP_IDS})"
)
JOINERS = f"(SELECT DISTINCT group_id, user_id FROM {MATCHED_LOG} WHERE event = 'add')"
JOINS = f"""(
    SELECT group_id, user_id, min(event_datetime) AS joined_at
    FROM {MATCHED_LOG} WHERE event = 'add' AND event_datetime IS NOT NULL GROUP BY ALL
)"""
MEMBERSHIP_EVENTS = f"(SELECT * FROM {MATCHED_LOG} WHERE event IN ('add', 'leave') AND event_datetime IS NOT NULL)"

# The five primes of the XXH64 hash function.
_XXH64_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def hash_key(*ids: str) -> str:
    """Build a SQL expression that hashes integer IDs into a surrogate key."""
    null_mask = "1"
    for value in ids:
        null_mask = f"({null_mask} * 2 + ({value} IS NULL)::INT)"
    hash_expr = _xxh64(null_mask, *ids)
    if len(ids) > 1:
        return hash_expr
    (id_expr,) = ids
    return f"if({id_expr} >= 0, xor({id_expr}, {_xxh64(f'{id_expr} % {2**20}')} // {2**20} * {2**20}), {hash_expr})"


def _xxh64(*exprs: str) -> str:
    """Build a SQL expression for the low 63 bits of XXH64, chained over the non-null integer inputs."""
    p1, p2, p3, p4, p5 = (f"{prime}::UHUGEINT" for prime in _XXH64_PRIMES)
    modulus = f"{2**64}::UHUGEINT"
    uint64_max = f"{2**64 - 1}::UHUGEINT"
    inputs = f"[((x::HUGEINT + {2**64}) % {2**64})::UHUGEINT FOR x IN [{', '.join(exprs)}] IF x IS NOT NULL]"
    # Multiplying by 2^n modulo 2^64 - 1 rotates a 64-bit word left by n bits.
    lane = f"v * {p2} % {modulus} * {2**31}::UHUGEINT % {uint64_max} * {p1} % {modulus}"
    merged = f"(xor((h + {p5} + 8::UHUGEINT) % {modulus}, {lane}) * {2**27}::UHUGEINT % {uint64_max} * {p1} + {p4}) % {modulus}"
    factor = f"CASE s WHEN 33 THEN {p2} WHEN 29 THEN {p3} ELSE 1::UHUGEINT END"
    avalanche = f"list_reduce([33, 29, 32]::UHUGEINT[], lambda m, s: xor(m, m >> s) * {factor} % {modulus}, {merged})"
    return f"(list_reduce({inputs}, lambda h, v: {avalanche}, 42::UHUGEINT) % {2**63}::UHUGEINT)::BIGINT"


def exact_ratio(numerator: str, denominator: str) -> str:
    scaled_ratio = f"({numerator}::HUGEINT * {2 * 10**18} + {denominator}) // nullif(2 * {denominator}::HUGEINT, 0)"
    return f"(({scaled_ratio} // {10**18}) || '.' || lpad(({scaled_ratio} % {10**18})::VARCHAR, 18, '0'))::DECIMAL(38, 18)"
