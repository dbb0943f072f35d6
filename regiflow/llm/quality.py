"""Quality rules for whole texts, compiled into one projection of built-in Spark expressions.

``THRESHOLDS`` is the rule table: a measure and its least and greatest accepted
value. ``measures`` derives every measure from the text without user functions
and without a shuffle; ``judge`` turns the table into one condition. Two fixed
rules come first: at least 50 words, and at most half of the words in
repeated three-word windows.

Words are separated by ASCII white space. To find repeated windows, each window
is packed into one long, with 36 bits of its hash above its position, and the
longs are sorted; neighbours with equal hash bits are then compared word by
word. This takes n log n for n words. A null text has no words and is not kept.
Rows are independent, so repeated rows and further columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measure: least and greatest accepted value (None: no bound).
THRESHOLDS = {
    "mean_word_length": (3.0, 12.0),
    "symbols_per_word": (None, 0.1),
    "exclamations_per_word": (None, 0.1),
    "stop_word_share": (0.05, None),
    "repeated_line_share": (None, 0.5),
}

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his are this at from or have an they which you "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es werden aus er hat dass sie nach bei "
    "le et les est dans du pour qui il au sur une pas par plus ce sont avec "
    "de la que el en y los del se las un con no su al lo como más pero sus"
).split()

_SPACE = " \t\n\x0b\f\r"
_POSITION_BITS = 28
_POSITION = (1 << _POSITION_BITS) - 1


def _same_window(other: int) -> str:
    """Whether the window at sorted place ``i`` equals the one ``other`` places on, by hash bits and then by words."""
    at, place = f"get(_windows, i + {other})", lambda x: f"cast({x} & {_POSITION} as int)"
    words = " and ".join(f"_words[{place('w')} + {k}] = _words[{place(at)} + {k}]" for k in range(3))
    return f"(shiftright(w, {_POSITION_BITS}) = shiftright({at}, {_POSITION_BITS}) and {words})"


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, symbols, lines and repetitions, and the ratios that the rules bound."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    stop_words = ", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))
    count_outside = lambda kept: F.length(F.regexp_replace("text", f"[^{kept}]+", "")).cast("long")
    split = docs.withColumns({
        "_words": F.when(text == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(text, r"[ \t\n\x0B\f\r]+")),
        "_lines": F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != ""),
    })
    windows = split.withColumn("_windows", F.expr(f"""
        sort_array(slice(transform(_words, (w, i) ->
            (xxhash64(w, get(_words, i + 1), get(_words, i + 2)) & {~_POSITION}) | i), 1, greatest(size(_words) - 2, 0)))"""))
    # A third window between two equal ones can share their hash bits by chance, so the neighbour after next counts too.
    repeated = windows.withColumn("_repeated", F.expr(f"""
        sort_array(transform(filter(_windows, (w, i) -> {' or '.join(map(_same_window, (-1, 1, -2, 2)))}), w -> w & {_POSITION}))"""))
    counted = repeated.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.coalesce(count_outside("#*$%&|<>"), F.lit(0).cast("long")),
        "n_exclamations": F.coalesce(count_outside("!"), F.lit(0).cast("long")),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # Windows that overlap share words: each adds what lies before the next one.
        "n_repeat_words": F.expr("""
            aggregate(transform(_repeated, (p, i) -> least(3L, coalesce(get(_repeated, i + 1), p + 3) - p)), 0L, (a, n) -> a + n)"""),
        "n_stop_words": F.expr(f"size(filter(_words, w -> lower(w) in ({stop_words})))").cast("long"),
    })
    per_word = lambda column: F.col(column) / F.greatest("n_words", F.lit(1))
    return counted.drop("_words", "_lines", "_windows", "_repeated").withColumns({
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "exclamations_per_word": per_word("n_exclamations"),
        "stop_word_share": per_word("n_stop_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })


def judge(docs: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """``docs`` with all measures, ``base_failed`` (too few words or too many repetitions) and ``kept``."""
    accepted = ~F.col("base_failed")
    for measure, (least, greatest) in thresholds.items():
        if least is not None:
            accepted &= F.col(measure) >= least
        if greatest is not None:
            accepted &= F.col(measure) <= greatest
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures(docs).withColumn("base_failed", base_failed).withColumn("kept", accepted)
