"""The experiment hash: a repeatable number in [0, 1) per key, computed in the JVM.

The key's text is hashed with SHA-256 and the 32 digest bytes are folded with the
Adler-32 checksum; the checksum over 2^32 is the hash. Spark has no Adler-32, so the
checksum is unrolled over the digest: the 64 hex characters are read as eight 32-bit
words, each word gives four bytes by shifting, and with bytes x[0..31]

    A = 1 + sum(x[i])                         (never reaches the modulus 65521)
    B = (32 + sum((32 - i) * x[i])) mod 65521

the checksum is B * 65536 + A. Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADLER_MOD = 65521
DIGEST_BYTES = 32


def key_text(c: Column) -> Column:
    """The text a key is hashed by: its decimal or string form, ``'None'`` for null."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def digest_bytes(text: Column) -> list[Column]:
    """The 32 bytes of SHA-256 over the UTF-8 text, as integer columns."""
    hexdigest = F.sha2(text, 256)
    out: list[Column] = []
    for w in range(DIGEST_BYTES // 4):
        word = F.conv(F.substring(hexdigest, 8 * w + 1, 8), 16, 10).cast("bigint")
        for j in range(4):
            out.append(F.shiftright(word, 24 - 8 * j).bitwiseAND(F.lit(255)))
    return out


def adler_of_digest(text: Column) -> Column:
    """Adler-32 checksum of the SHA-256 digest of ``text``, as a bigint."""
    xs = digest_bytes(text)
    a = F.lit(1)
    b = F.lit(DIGEST_BYTES)
    for i, x in enumerate(xs):
        a = a + x
        b = b + x * F.lit(DIGEST_BYTES - i)
    return (F.pmod(b, F.lit(ADLER_MOD)) * F.lit(65536) + a).cast("bigint")


def unit_interval_hash(key: Column) -> Column:
    """Hash of a key into [0, 1): Adler-32 of SHA-256 of its text, divided by 2^32."""
    return adler_of_digest(key_text(key)).cast("double") / F.lit(float(2**32))
