"""Testing whether a token could be a uniformly random string of its encoding, with built-in functions alone.

The battery has the classic tests (Knuth, "Seminumerical Algorithms", 3.3.2): chi-squared for the uniformity of the
alphabet, by symbol and by class of symbols; runs; and serial correlation. Fisher's method joins their p-values.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.records import record
from tickloom.llm.spans import let


@dataclass(frozen=True)
class Encoding:
    """An alphabet in three classes of symbols, and the pattern of the tokens that are taken to be written in it."""

    name: str
    pattern: str
    lower: str
    upper: str
    others: str

    @property
    def alphabet(self) -> str:
        return self.lower + self.upper + self.others


# The usual encodings of keys, smallest alphabet first. A token of letters alone is held against base 62: in a smaller
# alphabet its lack of digits would be too weak a sign to tell a word from a key.
ENCODINGS = (
    Encoding("hex", r"[0-9a-f]+", "abcdef", "", string.digits),
    Encoding("hex", r"[0-9A-F]+", "", "ABCDEF", string.digits),
    Encoding("base32", r"[A-Z]*+[2-7][A-Z2-7]*", "", string.ascii_uppercase, "234567"),
    Encoding(
        "base36", r"[A-Z]*+[0-9][A-Z0-9]*", "", string.ascii_uppercase, string.digits
    ),
    Encoding(
        "base36", r"[a-z]*+[0-9][a-z0-9]*", string.ascii_lowercase, "", string.digits
    ),
    Encoding(
        "base62",
        r"[A-Za-z0-9]+",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
    ),
    Encoding(
        "base64",
        r"[A-Za-z0-9+/]+",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits + "+/",
    ),
    Encoding(
        "base64url",
        r"[A-Za-z0-9_-]+",
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits + "-_",
    ),
)


def infer_encoding(token: Column) -> Column:
    """The first encoding that fits: its ``name``, ``alphabet`` and the ``shares`` of its classes. Null if none does."""

    def describe(encoding: Encoding) -> Column:
        shares = [
            len(part) / len(encoding.alphabet)
            for part in (encoding.lower, encoding.upper, encoding.others)
        ]
        described = record(
            name=F.lit(encoding.name),
            alphabet=F.lit(encoding.alphabet),
            shares=F.lit(shares),
        )
        return F.when(token.rlike(rf"\A{encoding.pattern}\z"), described)

    return F.coalesce(*map(describe, ENCODINGS))


def run_randomness_tests(token: Column) -> Column:
    """A token's ``encoding``, the natural log of each test's p-value, and ``log_p`` for all of them together.

    The token needs at least three characters. The values are null if it fits no encoding.
    """

    def tests(encoding: Column, symbols: Column) -> Column:
        size = F.length(encoding["alphabet"]).cast("double")
        return record(
            symbols=_upper_tail_log_p(_symbol_uniformity_z_score(symbols, size)),
            classes=_class_uniformity_log_p(token, encoding["shares"]),
            runs=_two_tailed_log_p(_runs_test_z_score(token, encoding["shares"])),
            serial=_two_tailed_log_p(_serial_correlation_z_score(symbols, size)),
        )

    def judged(encoding: Column) -> Column:
        symbols = F.transform(
            F.split(token, ""),
            lambda character: F.position(character, encoding["alphabet"]) - 1,
        )
        each = let(symbols, lambda bound: tests(encoding, bound))
        return let(
            each,
            lambda logs: record(
                encoding=encoding["name"],
                tests=logs,
                log_p=_fisher_combined_log_p(logs),
            ),
        )

    return let(infer_encoding(token), judged)


def _symbol_uniformity_z_score(symbols: Column, size: Column) -> Column:
    """Pearson's statistic over the alphabet, as a normal score by the cube root of Wilson and Hilferty."""
    length = F.size(symbols).cast("double")

    def count(state: Column, symbol: Column) -> Column:
        seen = F.when(symbol == state["symbol"], state["seen"] + 1).otherwise(1.0)
        return record(symbol=symbol, seen=seen, squares=state["squares"] + 2 * seen - 1)

    nothing = record(symbol=F.lit(-1), seen=F.lit(0.0), squares=F.lit(0.0))
    statistic = (
        F.aggregate(F.sort_array(symbols), nothing, count)["squares"] * size / length
        - length
    )
    spread = 2 / (9 * (size - 1))
    return (F.cbrt(statistic / (size - 1)) - 1 + spread) / F.sqrt(spread)


def _class_uniformity_log_p(token: Column, shares: Column) -> Column:
    """The log p-value of Pearson's statistic over the classes, which has power even where most symbols are unseen."""
    counts = F.array(
        *(
            F.regexp_count(token, F.lit(pattern))
            for pattern in ("[a-z]", "[A-Z]", "[^A-Za-z]")
        )
    )
    length = F.length(token)
    terms = F.zip_with(
        counts,
        shares,
        lambda count, share: F.try_divide(
            (count - length * share) ** 2, length * share
        ),
    )
    statistic = _array_sum(F.array_compact(terms))
    return F.when(F.array_min(shares) > 0, -statistic / 2).otherwise(
        _two_tailed_log_p(F.sqrt(statistic))
    )


def _runs_test_z_score(token: Column, shares: Column) -> Column:
    """The normal score of the number of runs of one class. Names and words have far fewer than keys."""
    changes = F.regexp_count(token, F.lit("[a-z]+|[A-Z]+|[^A-Za-z]+")) - 1
    pairs = F.length(token) - 1
    two_alike = _array_sum(F.transform(shares, lambda share: share**2))
    three_alike = _array_sum(F.transform(shares, lambda share: share**3))
    variance = pairs * two_alike * (1 - two_alike) + 2.0 * (pairs - 1) * (
        three_alike - two_alike**2
    )
    return (changes - pairs * (1 - two_alike)) / F.sqrt(variance)


def _serial_correlation_z_score(symbols: Column, size: Column) -> Column:
    """The normal score of the correlation between each symbol's number and the next one's."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    pairs = F.size(symbols) - 1
    products = F.zip_with(
        F.slice(symbols, 1, pairs),
        F.slice(symbols, 2, pairs),
        lambda a, b: (a - mean) * (b - mean),
    )
    return _array_sum(products) / (variance * F.sqrt(pairs))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _two_tailed_log_p(score: Column) -> Column:
    """ln P(|Z| > |score|), within 0.3 % of P at any distance (Börjesson and Sundberg, 1979)."""
    at_distance = let(
        F.abs(score),
        lambda z: -z * z / 2 - F.log(0.661 * z + 0.339 * F.sqrt(z * z + 5.51)),
    )
    return at_distance + math.log(0.339 * math.sqrt(5.51))


def _upper_tail_log_p(score: Column) -> Column:
    def one_sided(z: Column) -> Column:
        return let(
            _two_tailed_log_p(z) - math.log(2),
            lambda far: F.when(z > 0, far).otherwise(F.log1p(-F.exp(far))),
        )

    return let(score, one_sided)


def _fisher_combined_log_p(logs: Column) -> Column:
    """Twice the sum of four negative log p-values is chi-squared with eight degrees, whose tail has a closed form."""
    surprise = -(logs["symbols"] + logs["classes"] + logs["runs"] + logs["serial"])
    return let(surprise, lambda s: F.log1p(s + s**2 / 2 + s**3 / 6) - s)
