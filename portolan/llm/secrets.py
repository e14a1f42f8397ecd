"""Finding passwords, keys and other secrets in texts, in built-in column functions only.

Three patterns find secrets by their form. Beyond them, every long enough
string of letters and digits is tested for randomness: how evenly it uses the
alphabet of its encoding (chi-squared), how often it changes between digits,
capitals and small letters (runs), and whether neighbouring characters are
related (serial correlation). A string counts as a secret if it passes as
random and would be very unlikely as a word, name or number written in the same
alphabet. That likelihood is held against a false-discovery limit over all
strings of the text, in which longer strings weigh more. Strings of letters in
one case are taken for words, however random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.expressions import let, running

#: Kinds of secrets in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

#: Share of false finds that is accepted among the random strings of a text.
FALSE_FINDS = 0.001
#: Deviations at which a string no longer passes as random.
REJECT = 4.0

#: Encodings, the first that fits counts: the pattern of its strings; its number of letters; how far text in it departs
#: from even use of them (letters times the chance that two characters agree, less one); how often neighbours differ in
#: kind (digit, capital, small letter) in random strings; and how often in names, which have few digits in one case and
#: many capitals, like firstSecondThird, in two.
_ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", 16.0, 0.9, 0.469, 0.12),
    ("^([A-Z2-7]+|[a-z2-7]+)$", 32.0, 1.1, 0.305, 0.09),
    ("^([a-z0-9]+|[A-Z0-9]+)$", 36.0, 1.4, 0.401, 0.13),
    ("^[A-Za-z]+$", 52.0, 2.4, 0.5, 0.32),
    ("", 64.0, 3.2, 0.645, 0.33),
)

#: Beyond any place in a text, and the characters of the pieces that long texts are cut into.
_FAR, _PIECE = 2**31 - 1, 4096

_SPAN = "struct<kind:int,start:int,end:int>"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Kind, start and end of each match, in characters, with the matched ``value``."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between matches tells where each one starts.
    lengths = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("value")))
    empty = F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>")

    def placed(x: Column, at: Column) -> Column:
        start = at + x["gap"]
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + x["size"]).alias("end"), x["value"].alias("value"))

    found = let(F.filter(lengths, lambda x: x["size"].isNotNull()), lambda all_: F.zip_with(
        all_, running(F.transform(all_, lambda x: x["gap"] + x["size"]), 0, lambda a, b: a + b), placed))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _unlikely_as_text(value: Column) -> Column:
    """The chance that a word, name or number looks as random as ``value``; 1 if it does not pass as random."""
    size = F.length(value).cast("double")
    encodings = [(pattern, F.struct(*(F.lit(x).alias(name) for name, x in zip(("letters", "uneven", "changes", "named"), numbers)))) for pattern, *numbers in _ENCODINGS]
    encoding = F.coalesce(*(F.when(value.rlike(pattern), numbers) for pattern, numbers in encodings))

    chars = F.split(value, "")
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(size - F.length(F.replace(value, c, F.lit(""))), F.lit(2)))
    runs = F.length(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Z]+", "A"), "[a-z]+", "a")) - F.lit(1.0)
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))

    def related(x: Column) -> Column:
        mean = F.aggregate(x, F.lit(0.0), lambda s, v: s + v) / size
        both = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return let(mean, lambda m: F.aggregate(both, F.lit(0.0), lambda s, v: s + (v["a"] - m) * (v["b"] - m)) / F.greatest(F.aggregate(x, F.lit(0.0), lambda s, v: s + (v - m) * (v - m)), F.lit(1e-9)))

    def judge(seen: Column) -> Column:
        letters, uneven, changes, named = (seen["encoding"][x] for x in ("letters", "uneven", "changes", "named"))
        uniform = letters / size * seen["squares"] - size
        even = (uniform - letters + 1) / F.sqrt(2 * (letters - 1))
        lively = (seen["runs"] - changes * (size - 1)) / F.sqrt(changes * (1 - changes) * (size - 1))
        passes = (even < REJECT) & (F.abs(lively) < REJECT) & (F.abs(seen["serial"]) * F.sqrt(size) < REJECT)
        from_words = ((letters - 1) + (size - 1) * uneven - uniform) / F.sqrt(2 * (letters - 1) + 4 * (size - 1) * uneven)
        from_names = (seen["runs"] - named * (size - 1)) / F.sqrt(named * (1 - named) * (size - 1))
        distance = (from_words + from_names) / F.sqrt(F.lit(2.0))
        return F.when(passes & (distance > 0), F.exp(-distance * distance / 2) / 2).otherwise(F.lit(1.0))

    return let(F.struct(encoding.alias("encoding"), squares.alias("squares"), runs.alias("runs"), let(codes, related).alias("serial")), judge)


def _discoveries(strings: Column) -> Column:
    """Strings that stay below the false-discovery limit, with chances divided by relative length."""
    def weighed(all_: Column) -> Column:
        mean = F.aggregate(all_, F.lit(0.0), lambda s, x: s + x["end"] - x["start"]) / F.size(all_)
        return let(mean, lambda m: F.transform(all_, lambda x: F.struct(
            (_unlikely_as_text(x["value"]) * m / (x["end"] - x["start"])).alias("chance"), x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))

    def below(w: Column) -> Column:
        chances = F.array_sort(F.transform(w, lambda x: x["chance"]))
        limit = F.array_max(F.filter(F.transform(chances, lambda p, i: F.when(p <= FALSE_FINDS * (i + 1) / F.size(w), p)), lambda p: p.isNotNull()))
        return let(limit, lambda most: F.filter(w, lambda x: x["chance"] <= most))

    plain = lambda found: F.transform(found, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return let(strings, lambda all_: F.when(F.size(all_) > 0, plain(let(weighed(all_), below))))


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """Add ``out_col``: the secrets of each text as an array of (``kind``, ``start``, ``end``).

    ``kind`` is a place in ``KINDS``; places count characters, the end is
    exclusive, and spans are ordered by start and kind. Matches of one kind do
    not overlap; different kinds may. Random strings are listed where no
    pattern found anything. A null text is empty. Rows and other columns stay
    as they are.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = lambda spans: F.transform(spans, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    # The match before the value ends in a sign and an optional quote, so the value's length is taken from its own group.
    values = F.regexp_extract_all(text, F.lit(_ASSIGN), F.lit(2))
    long_enough = let(values, lambda v: F.filter(_spans(text, _ASSIGN, 0), lambda x, i: F.length(F.get(v, i)) >= 8))
    assigned = F.when(text.rlike(_ASSIGN), plain(long_enough)).otherwise(F.array().cast(f"array<{_SPAN}>"))
    random = F.coalesce(_discoveries(_spans(text, _STRING, 3)), F.array().cast(f"array<{_SPAN}>"))

    def apart(spans: Column) -> Column:
        """Without random strings that share characters with a span of another kind before or after them."""
        known = lambda name, other: F.transform(spans, lambda x: F.when(x["kind"] < 3, x[name]).otherwise(other))
        ended = running(known("end", 0), 0, F.greatest)
        begins = F.reverse(running(F.reverse(known("start", _FAR)), _FAR, F.least))
        free = F.zip_with(spans, F.zip_with(ended, begins, lambda a, b: F.struct(a.alias("ended"), b.alias("begins"))), lambda x, near: F.when(
            (x["kind"] < 3) | (near["ended"] <= x["start"]) & (near["begins"] >= x["end"]), x))
        return F.filter(free, lambda x: x.isNotNull())

    in_order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return docs.withColumn(out_col, let(F.array_sort(F.concat(assigned, plain(_spans(text, _ACCESS, 1)), plain(_spans(text, _HEX, 2)), random), in_order), apart))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch covered by spans replaced by ``mark``."""
    # Reaching a place in a text means walking there, so the text is cut into pieces first.
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))

    def clean(pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / _PIECE).cast("int")
            near = F.slice(pieces, first + 1, F.floor(end / _PIECE).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * _PIECE + 1, end - start)

        ended = running(F.transform(spans, lambda x: x["end"]), 0, F.greatest)
        parts = F.zip_with(spans, ended, lambda x, at: F.when(x["start"] < at, F.lit("")).otherwise(F.concat(between(at, x["start"]), F.lit(mark))))
        return F.concat(F.array_join(parts, ""), between(F.array_max(F.transform(spans, lambda x: x["end"])), F.length(text)))

    return F.when(F.size(spans) > 0, let(pieces, clean)).otherwise(text)
