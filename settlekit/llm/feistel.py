"""A keyed permutation of mixed-radix numbers, in built-in expressions.

A number is an array of digits, each a struct of `value` and `radix`. The Feistel halves are the
digits at even and at odd places. Each pass adds a keyed hash of one half to the other, digit by
digit and modulo each radix, so the result has the same radices and can be undone with the key.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from settlekit.llm.expressions import let

PASSES = 10


def make_digit(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("long").alias("value"), lit(radix).cast("long").alias("radix")
    )


def _hmac(key: bytes, message: Column) -> Column:
    """HMAC-SHA-256 in hex, under the digest of `key`."""
    block = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    digest = unhex(sha2(concat(inner, message.cast("binary")), 256))
    return sha2(concat(outer, digest), 256)


def permute(digits: Column, key: bytes, tweak: Column, inverse: bool = False) -> Column:
    """Map a number to another with the same radices. Each `tweak` gives its own permutation."""

    def one_pass(number: Column, turn: Column) -> Column:
        fixed_half = F.filter(number, lambda _, place: (place + turn) % 2 == 1)
        message = concat_ws(
            "|",
            tweak,
            turn,
            number["radix"].cast("string"),
            fixed_half["value"].cast("string"),
        )

        def shifted(seed: Column, old: Column, place: Column) -> Column:
            drawn = substring(sha2(concat_ws("|", seed, place), 256), 1, 15)
            step = conv(drawn, 16, 10).cast("long") * (-1 if inverse else 1)
            new = make_digit(pmod(old["value"] + step, old["radix"]), old["radix"])
            return when((place + turn) % 2 == 0, new).otherwise(old)

        return let(
            _hmac(key, message),
            lambda seed: transform(
                number, lambda old, place: shifted(seed, old, place)
            ),
        )

    turns = sequence(lit(0), lit(PASSES - 1))
    return aggregate(reverse(turns) if inverse else turns, digits, one_pass)
