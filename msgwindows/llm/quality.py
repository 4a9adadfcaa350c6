"""Quality rules: text statistics, and documents whose statistics are far from those of their kind."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stored

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_SHOUTED = "ABCDEFGHIJKLMNOPQRSTUVWXYZ!"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of ``text``: words, their characters, symbols, shouting, repeated lines and repeated words.

    Words are runs without ASCII white space; ``word_chars`` counts their code points.
    ``n_shouted`` counts A-Z and exclamation marks, ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words
    that lie in a three-word window which the text holds at least twice. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    letters = F.translate(text, _SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    counted = (docs.withColumn("_words", F.when(letters == "", F.array().cast("array<string>"))
                               .otherwise(F.split(F.btrim(text, F.lit(_SPACE)), r"[\x20\x09-\x0D]+")))
               .withColumn("_lines", lines))
    windows = counted.withColumn("_windows", F.expr("""
        array_sort(CASE WHEN size(_words) < 3 THEN array() ELSE transform(sequence(0, size(_words) - 3),
            i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS hash, i AS at)) END)"""))
    repeated = windows.withColumn("_repeated", F.expr("""
        array_sort(transform(filter(_windows, (w, i) -> (i > 0 AND w.hash = _windows[greatest(i - 1, 0)].hash)
            OR (i < size(_windows) - 1 AND w.hash = _windows[least(i + 1, size(_windows) - 1)].hash)), w -> w.at))"""))
    return repeated.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"), F.length(letters).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, _SHOUTED, ""))).cast("long").alias("n_shouted"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(_repeated, named_struct('last', -3, 'words', 0L),
            (sum, at) -> named_struct('last', at, 'words', sum.words + least(3, at - sum.last)), sum -> sum.words)""")
        .alias("n_repeat_words"))


#: Statistics as the estimates see them: logarithms and roots make their spread even.
#: The number beside each is a spread that is always tolerated, also where all usual values are equal.
VECTOR = {
    "x0": ("ln(word_chars / n_words)", 0.1),
    "x1": ("sqrt(n_symbols / n_words)", 0.1),
    "x2": ("sqrt(n_shouted / word_chars)", 0.1),
    "x3": ("sqrt(n_dup_lines / n_words)", 0.05),
    "x4": ("sqrt(n_repeat_words / n_words)", 0.1),
}
_PAIRS = list(combinations_with_replacement(range(len(VECTOR)), 2))


def _distance() -> Column:
    """The squared Mahalanobis distance of x0.. from m0.., with the lower triangle c.. of the covariance's Cholesky factor."""
    steps: list[Column] = []
    for i in range(len(VECTOR)):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest -= F.col(f"c{i}{j}") * steps[j]
        steps.append(rest / F.col(f"c{i}{i}"))
    return sum((s * s for s in steps[1:]), steps[0] * steps[0])


def _factored(moments: DataFrame, consistency: float) -> DataFrame:
    """Cholesky factors of the covariances v.. with each statistic's tolerated spread added."""
    floors = [floor for _, floor in VECTOR.values()]
    for i in range(len(VECTOR)):
        for j in range(i + 1):
            value = F.col(f"v{j}{i}") * consistency + (floors[i] ** 2 if i == j else 0)
            for k in range(j):
                value -= F.col(f"c{i}{k}") * F.col(f"c{j}{k}")
            moments = moments.withColumn(f"c{i}{j}", F.sqrt(F.greatest(value, F.lit(floors[i] ** 2 / 100))) if i == j
                                         else value / F.col(f"c{j}{j}"))
    return moments.drop(*(f"v{i}{j}" for i, j in _PAIRS))


def covariance_estimates(rows: DataFrame, keys: list[str], share: float = 0.75, consistency: float = 1.4,
                         steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimates of the statistic vectors per group of ``keys``.

    Starts from medians and quartile distances. Each step keeps the ``share`` of a group's rows
    that lie nearest to the estimate and estimates anew from them, which never raises the
    covariance's determinant. ``consistency`` makes the covariance of that core fit normal data.
    All of it is aggregation: a group is never gathered, and two small tables per step are joined.
    """
    quartiles = rows.groupBy(*keys).agg(F.count("*").alias("members"), *(
        F.percentile_approx(x, [0.25, 0.5, 0.75], 1_000).alias(f"q{i}") for i, x in enumerate(VECTOR)))
    estimate = quartiles.select(*keys, "members", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(len(VECTOR))), *(
        (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, 2) if i == j else F.lit(0.0)).alias(f"v{i}{j}") for i, j in _PAIRS))
    estimate = stored(_factored(estimate, 1.0), "quality")
    same = lambda other: [F.col(f"r.{k}").eqNullSafe(F.col(f"{other}.{k}")) for k in keys]
    for _ in range(steps):
        far = (rows.alias("r").join(estimate.alias("e"), same("e"))
               .select(*(f"r.{c}" for c in [*keys, *VECTOR]), "members", _distance().alias("distance")))
        reach = far.groupBy(*keys).agg(F.percentile_approx("distance", share, 1_000).alias("reach"))
        core = far.alias("r").join(reach.alias("n"), same("n")).where("distance <= reach")
        moments = core.groupBy(*(F.col(f"r.{k}").alias(k) for k in keys)).agg(
            F.max("members").alias("members"), *(F.avg(x).alias(f"m{i}") for i, x in enumerate(VECTOR)),
            *(F.covar_pop(f"x{i}", f"x{j}").alias(f"v{i}{j}") for i, j in _PAIRS))
        estimate = stored(_factored(moments, consistency), "quality")
    return estimate


def judged(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, most_distance: float = 30.0,
           least_members: int = 200) -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``distance`` and ``kept``.

    The base rules reject texts of under ``least_words`` words or with over ``most_repeated`` of
    their words in repeated windows. The others are compared with the robust centre and spread
    of their language and source, of their language where the source has under
    ``least_members`` such texts, or of all languages where the language has; a squared distance over ``most_distance`` (about one in 70,000
    for normal data) rejects. In a table with too few texts the base rules alone decide. A
    null language or source is a group of its own. One row for each input row.
    """
    counted = stored(text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text"), "quality")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    vectors = counted.where(~failed).select("*", *(F.expr(e).alias(x) for x, (e, _) in VECTOR.items()))
    every = F.lit(None).cast("string")
    levels = F.array(*(F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source")) for level, lang, source in (
        ("source", F.col("lang"), F.col("source")), ("lang", F.col("lang"), every), ("all", every, every))))
    level_rows = vectors.select(F.inline(levels), *VECTOR)
    estimates = covariance_estimates(level_rows, ["level", "lang", "source"]).where(F.col("members") >= least_members)
    of = [F.struct("members", *(c for c in estimates.columns if c[0] in "mc" and c[1:].isdigit())).alias("estimate")]
    narrow = estimates.where("level = 'source'").select("lang", "source", *of).alias("n")
    wide = estimates.where("level = 'lang'").select("lang", *of).alias("w")
    widest = estimates.where("level = 'all'").select(*of).alias("a")
    found = (vectors.alias("r").join(narrow, F.col("r.lang").eqNullSafe(F.col("n.lang")) & F.col("r.source").eqNullSafe(F.col("n.source")), "left")
             .join(wide, F.col("r.lang").eqNullSafe(F.col("w.lang")), "left")
             .join(F.broadcast(widest), F.lit(True), "left")
             .select("r.*", F.coalesce("n.estimate", "w.estimate", "a.estimate").alias("estimate")))
    far = found.select(*counted.columns, *VECTOR, "estimate.*").withColumn("distance", _distance()).select(*counted.columns, "distance")
    every = far.unionByName(counted.where(failed).withColumn("distance", F.lit(None).cast("double")))
    return every.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance))
