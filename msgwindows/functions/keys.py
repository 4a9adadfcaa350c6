"""Repeatable per-message draws: shards and sampling decisions.

A draw is a salted 32-bit hash of the message id: the first 8 hex digits of the MD5
digest of ``salt + ':' + message_id``, read as an unsigned integer. It is stable under
task retries and repartitioning, so a lost executor can recompute a partition and
send every message to the same shard again.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def salted_hash32(salt: str, message_id: Column) -> Column:
    """Unsigned 32-bit hash in ``[0, 2**32)`` of ``salt:message_id`` (MD5 prefix)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), message_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def shard_of(message_id: Column, num_shards: int = 5, salt: str = "shard") -> Column:
    """Shard ``0 .. num_shards-1`` that depends only on the message id."""
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    return (salted_hash32(salt, message_id) % F.lit(num_shards)).cast("int")


def sample_draw(message_id: Column, salt: str = "sample") -> Column:
    """Uniform draw in ``[0, 1)`` for a message."""
    return salted_hash32(salt, message_id) / F.lit(float(HASH_RANGE))


def is_sampled(message_id: Column, threshold: float = 0.1, salt: str = "sample") -> Column:
    """True when the message's draw is at least ``threshold`` (keeps ``1 - threshold``)."""
    return sample_draw(message_id, salt) >= F.lit(threshold)


def fresh_salt() -> str:
    """A new random salt, drawn once per run on the driver.

    Hashing with a fresh salt gives independent uniform draws for every run while each
    message's draw stays fixed within the run, so task retries agree with each other.
    """
    return "run-" + secrets.token_hex(16)
