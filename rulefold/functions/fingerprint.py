"""128-bit fingerprints of rows and of sets of rows.

A set's fingerprint is the XOR of its members' digests. This allows map-side aggregation in constant
memory regardless of set size, and removal of a member in constant time. A list is fingerprinted as
the set of its (position, member) pairs.

The probability of an accidental collision among a trillion distinct sets is about 1e-15. The hash
is not cryptographic, so it does not protect against deliberately crafted collisions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulefold.functions.text import quoted

_SEEDS = {"high": 1, "low": 2}


def _build_digest_struct(template: str) -> Column:
    struct_fields = (
        f"'{half}', " + template.replace("<half>", half).replace("<seed>", str(seed))
        for half, seed in _SEEDS.items()
    )
    return F.expr(f"named_struct({', '.join(struct_fields)})")


def digest(*columns: str) -> Column:
    """Compute a row's digest over ``columns``.

    ``xxhash64`` skips nulls, so each value is hashed together with a null indicator. Otherwise
    ``('a', null)`` and ``(null, 'a')`` would collide.
    """
    hash_args = ", ".join(f"{quoted(c)} IS NULL, {quoted(c)}" for c in columns)
    return _build_digest_struct(f"xxhash64(<seed>, {hash_args})")


def aggregate_set_digest(member_column: str) -> Column:
    """Aggregate the digests in ``member_column``, which must be distinct within the group."""
    return _build_digest_struct(f"bit_xor({quoted(member_column)}.<half>)")


def remove_digest_member(set_column: str, member_column: str) -> Column:
    """Return the set digest in ``set_column`` with the digest in ``member_column`` removed."""
    return _build_digest_struct(
        f"{quoted(set_column)}.<half> ^ {quoted(member_column)}.<half>"
    )


def digest_to_hex(value: Column) -> Column:
    """Format a digest as 32 hexadecimal digits."""
    return F.concat(*[F.lpad(F.hex(value[half]), 16, "0") for half in _SEEDS])


def digest_from_hex(column: str) -> Column:
    """Parse the ``digest_to_hex`` string in ``column`` back into a digest."""
    struct_fields = [
        F.conv(F.substring(column, 16 * i + 1, 16), 16, -10).cast("bigint").alias(half)
        for i, half in enumerate(_SEEDS)
    ]
    return F.struct(*struct_fields)
