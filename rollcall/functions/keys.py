"""Column expressions for decoding and partitioning serialized record keys.

A schema registry serializer prefixes each key with a header: a zero magic byte and a four-byte
big-endian schema id. One logical key can have several encodings, and the header affects
partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAGIC_BYTE = b"\x00"
_HEADER_BYTES = 5
# 32-bit MurmurHash2 constants, with the seed used by Kafka producers.
_MURMUR_SEED = 0x9747B28C
_MURMUR_MULTIPLIER = 0x5BD1E995


def strip_schema_header(key_bytes: Column) -> Column:
    """Return the key bytes with the schema registry header removed, if present."""
    return F.substr(
        key_bytes, F.when(_has_schema_header(key_bytes), _HEADER_BYTES + 1).otherwise(1)
    )


def logical_key(key_bytes: Column) -> Column:
    """Strip the header and decode the key as UTF-8. Return null for a null or invalid key."""
    return F.try_validate_utf8(strip_schema_header(key_bytes).cast("string"))


def schema_id(key_bytes: Column) -> Column:
    """Return the unsigned schema id from the key's header, or null if there is no header."""
    parsed_id = F.conv(F.hex(F.substring(key_bytes, 2, _HEADER_BYTES - 1)), 16, 10)
    return F.when(_has_schema_header(key_bytes), parsed_id.cast("bigint"))


def assign_partition(key: Column, seq: Column, num_partitions: int) -> Column:
    """Assign a partition by hashing the key, or ``seq`` if the key is null."""
    hashed = F.when(key.isNull(), F.xxhash64(seq)).otherwise(F.xxhash64(key))
    return F.pmod(hashed, F.lit(num_partitions)).cast("int")


def producer_partition(key_bytes: Column, num_partitions: int) -> Column:
    """Return the partition chosen by Kafka's default partitioner, or null for a null key."""
    return (murmur2(key_bytes).bitwiseAND(2**31 - 1) % num_partitions).cast("int")


def murmur2(data: Column) -> Column:
    """Compute the unsigned 32-bit MurmurHash2 of binary data."""

    def multiply32(value: Column) -> Column:
        return (value * _MURMUR_MULTIPLIER).bitwiseAND(2**32 - 1)

    def xor_shift(value: Column, shift: int) -> Column:
        return value.bitwiseXOR(F.shiftright(value, shift))

    def mix_block(acc: Column, offset: Column) -> Column:
        hex_bytes = (F.hex(F.substring(data, offset + n, 1)) for n in (4, 3, 2, 1))
        word = F.conv(F.concat(*hex_bytes), 16, 10).cast("bigint")
        block_hash = multiply32(acc).bitwiseXOR(
            multiply32(xor_shift(multiply32(word), 24))
        )
        tail_hash = F.when(offset < size, multiply32(acc.bitwiseXOR(word))).otherwise(
            acc
        )
        return F.when(offset + 4 <= size, block_hash).otherwise(tail_hash)

    size = F.octet_length(data)
    block_offsets = F.sequence(F.lit(0), size, F.lit(4))
    initial_hash = size.cast("bigint").bitwiseXOR(_MURMUR_SEED)
    return F.aggregate(
        block_offsets,
        initial_hash,
        mix_block,
        lambda acc: xor_shift(multiply32(xor_shift(acc, 13)), 15),
    )


def _has_schema_header(key_bytes: Column) -> Column:
    has_magic_byte = F.substring(key_bytes, 1, 1) == F.lit(_MAGIC_BYTE)
    return has_magic_byte & (F.octet_length(key_bytes) >= _HEADER_BYTES)
