"""SQL fragments for bit-parallel (SWAR) operations on 21 octal digits packed into a ``bigint``.

Arguments and results are SQL text, so that fragments for many columns combine into one expression cheaply.
"""

DIGIT_BITS = 3
HIGHEST_DIGIT = 0o7
DIGITS_PER_WORD = 21

_ALL_ONES = int("1" * DIGITS_PER_WORD, 8)


def digit_at(word: str, shift: int | str) -> str:
    """Extract the digit that starts ``shift`` bits from the right."""
    return f"(shiftright({word}, {shift}) & {HIGHEST_DIGIT})"


def nonzero_digits(word: str) -> str:
    """Return a mask with a 1 for each nonzero digit: ``0o402`` gives ``0o101``."""
    return f"((({word}) | shiftright({word}, 1) | shiftright({word}, 2)) & {_ALL_ONES})"


def digits_at_least(word: str, threshold: int) -> str:
    """Return a mask with a 1 for each digit at or above ``threshold``: ``0o432`` and 3 give ``0o110``."""
    return (
        "("
        + " & ".join(_digits_not_equal(word, digit) for digit in range(threshold))
        + ")"
    )


def count_nonzero(word: str) -> str:
    """Count the nonzero digits."""
    return f"bit_count({nonzero_digits(word)})"


def digit_sum(word: str) -> str:
    """Sum all digits using weighted popcounts of their three bit positions."""
    return (
        "("
        + " + ".join(
            f"{bit} * bit_count({word} & {bit * _ALL_ONES})" for bit in (1, 2, 4)
        )
        + ")"
    )


def max_digit(word: str, upper_bound: int = HIGHEST_DIGIT) -> str:
    """Return the largest digit, assuming that none exceeds ``upper_bound``."""
    cases = (
        f"WHEN {_digits_not_equal(word, digit)} != {_ALL_ONES} THEN {digit}"
        for digit in range(upper_bound, 0, -1)
    )
    return f"CASE {' '.join(cases)} ELSE 0 END"


def mask_out_digits(word: str, mask: str) -> str:
    """Clear the digits of ``word`` where ``mask`` is nonzero: ``0o432`` and ``0o010`` give ``0o402``."""
    return f"({word} & ~({nonzero_digits(mask)} * {HIGHEST_DIGIT}))"


def _digits_not_equal(word: str, digit: int) -> str:
    return nonzero_digits(f"{word} ^ {digit * _ALL_ONES}")
