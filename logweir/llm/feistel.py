"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network: each round shifts the digits at either the even or the odd
positions by a keyed hash of the remaining digits. Every round is invertible, so distinct inputs
never collide. This is not a standardized format-preserving encryption (FPE) cipher.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    substring,
    transform,
    when,
)

from logweir.llm.expressions import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Map ``digits`` to new digits with the same radices.

    Each combination of key and tweak selects an independent permutation.
    """
    key_hash = lit(hashlib.sha256(key.encode()).hexdigest())
    direction = -1 if inverse else 1

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_digits = F.filter(state, lambda _, i: i % 2 != round_num % 2).cast(
            "ARRAY<STRING>"
        )

        def shift_digits(round_input: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                digest = sha2(concat_ws(" ", round_input, i.cast("string")), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
                shifted = pmod(digit + direction * shift, radices[i]).cast("int")
                return when(i % 2 == round_num % 2, shifted).otherwise(digit)

            return transform(state, shift_digit)

        header = (field.cast("string") for field in (tweak, size(state), round_num))
        return let(concat_ws(" ", key_hash, *header, fixed_digits), shift_digits)

    return aggregate(lit(list(range(ROUNDS))[::direction]), digits, apply_round)
