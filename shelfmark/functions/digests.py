"""Fixed-size hashes for cheap comparison of rows and sets of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split the 224-bit digest into four parts that each fit in a signed 64-bit integer.
_NUM_DIGEST_PARTS = 4
_BYTES_PER_PART = 7


def row_digest(*columns: str) -> Column:
    """Return the SHA-224 hash of the columns. Nulls hash equal to each other but not to `''`."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 224))


def set_digest(distinct_row_digest: Column) -> Column:
    """Aggregate a group's distinct row digests with XOR, avoiding a sort or `collect_list`."""
    hex_parts = [
        F.hex(
            F.substring(distinct_row_digest, 1 + i * _BYTES_PER_PART, _BYTES_PER_PART)
        )
        for i in range(_NUM_DIGEST_PARTS)
    ]
    return F.array(
        *[F.bit_xor(F.conv(part, 16, 10).cast("long")) for part in hex_parts]
    )
