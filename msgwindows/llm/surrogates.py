"""Personal data in texts, replaced by made-up values of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stored

_TITLES = {  # titles before a name, by the gender they state
    "female": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа",
    "male": "Mr|Herr|Monsieur|Señor|Sr|Господин",
}
#: What counts as personal data. Every pattern starts at a boundary and repeats without backtracking, so long runs cost no more.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![A-Za-z0-9])(?:[A-Fa-f0-9]{32,128}+|AKIA[A-Z0-9]{16})(?![A-Za-z0-9])",
    "card": r"(?<![\p{L}\p{N}.+-])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19}+)(?![\p{L}\p{N}])",
    "address": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?[\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}])(?:(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\p{N})",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "name": rf"(?<!\p{{L}})(?:{_TITLES['female']}|{_TITLES['male']})\.? \p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?",
}
ANY = "|".join(KINDS.values())

_FIRST_NAMES = {
    ("female", "latin"): "Anna Clara Elena Julia Laura Maria Nina Paula Rosa Sofia Teresa Vera",
    ("male", "latin"): "Adam Bruno David Felix Hugo Jonas Leon Martin Oscar Paul Simon Victor",
    ("female", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга",
    ("male", "cyrillic"): "Антон Борис Глеб Денис Егор Иван Максим Олег",
}
_SYLLABLES = {"latin": "ba be ca da do fe ga ha ka la le lo ma mi na ne no pa ra ri ro sa se ta to va ve wi",
              "cyrillic": "ба ва га да ди ка ко ла ли ма ми на но па ра ро са та то фе",
              "greek": "βα γα δα ζα κα κο λα λι μα μι να νο πα ρα ρο σα τα το φα χα"}


def _kind(value: Column) -> Column:
    """The first kind whose pattern the whole value fits."""
    first, *others = KINDS.items()
    chosen = F.when(value.rlike(f"^(?:{first[1]})$"), first[0])
    for kind, pattern in others:
        chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), kind)
    return chosen.otherwise("secret")


def _canonical(kind: Column, value: Column) -> Column:
    """What two mentions of the same entity have in common: no separators, no country code, no capitals."""
    digits = F.regexp_replace(value, r"\D", "")
    return (F.when(kind.isin("card", "ssn"), digits).when(kind == "phone", F.right(digits, F.lit(10))).otherwise(F.lower(value)))


def _pick(seed: Column, at: Column | int, many: int) -> Column:
    return F.pmod(F.xxhash64(seed, at if isinstance(at, Column) else F.lit(at)), F.lit(many)).cast("int")


def _respelled(value: Column, seed: Column, digits: str, letters: str) -> Column:
    """``value`` with new digits and letters in the places of the old ones.

    A character's draw depends on how many digits and letters follow it, so that mentions with
    other separators get the same ones; digits before the last ten of a phone number stay.
    """
    def one(char: Column, at: Column) -> Column:
        after = F.length(F.regexp_replace(F.substring(value, at + 2, F.length(value)), r"[^\p{L}\p{N}]", ""))
        number = F.substring(F.lit(digits), _pick(seed, after, len(digits)) + 1, F.lit(1))
        letter = F.substring(F.lit(letters), _pick(seed, after, len(letters)) + 1, F.lit(1))
        return (F.when(char.rlike(r"\p{N}"), number).when(char.rlike(r"\p{Lu}"), F.upper(letter))
                .when(char.rlike(r"\p{L}"), letter).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _name(value: Column, kind: Column, seed: Column, attempt: Column) -> Column:
    """A new surname or first name in the script of the old one.

    First names fit the gender at the first attempts. All others are made of syllables, one more with each attempt, so that names never run out.
    """
    result = F.lit(None).cast("string")
    for script, pattern in (("latin", ""), ("greek", r"\p{IsGreek}"), ("cyrillic", r"\p{IsCyrillic}")):
        syllables = F.split(F.lit(_SYLLABLES[script]), " ")
        many = len(_SYLLABLES[script].split())
        new = F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.get(syllables, _pick(seed, i, many))), ""))
        for gender in _TITLES:
            if names := _FIRST_NAMES.get((gender, script), "").split():
                usual = F.get(F.split(F.lit(" ".join(names)), " "), _pick(seed, 9, len(names)))
                new = F.when((kind == f"{gender} name") & (attempt < 3), usual).otherwise(new)
        result = F.when(value.rlike(pattern), new).otherwise(result)
    return result


def _parts(value: Column) -> Column:
    """What of a mention is replaced on its own: ``kind``, ``value`` and the ``lead`` that stays before it.

    A name has its surname and, if there is one, its first name; so a surname is replaced alike whoever bears it.
    A number whose check digit is wrong is no card and stays (kind ``kept``).
    """
    def part(kind, text, lead):
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), text.alias("value"), lead.alias("lead"))

    kind, words = _kind(value), F.split(value, " ")
    gender = F.when(value.rlike(f"^(?:{_TITLES['female']})[. ]"), "female name").otherwise("male name")
    title = F.concat(F.get(words, F.lit(0)), F.lit(" "))
    full = F.array(part(gender, F.get(words, F.lit(1)), title), part("surname", F.get(words, F.lit(2)), F.lit(" ")))
    named = F.when(F.size(words) > 2, full).otherwise(F.array(part("surname", F.get(words, F.lit(1)), title)))
    number = (kind == "card") & ~F.call_function("luhn_check", F.regexp_replace(value, r"\D", ""))
    return (F.when(kind == "name", named).when(number, F.array(part("kept", F.lit(""), value)))
            .otherwise(F.array(part(kind, value, F.lit("")))))


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The replacement of one mention, drawn from the secret ``key``, the entity and the attempt's number."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, _canonical(kind, value), attempt), 256)
    ten, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    country = F.regexp_extract(value, r"^(\+?\d{1,3}[ .-]?)(?=\(|\d{3}[ .-])", 1)
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    parts = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_pick(seed, i, 254) + 1).cast("string"))
    return (F.when(kind == "email", F.concat(_respelled(local, seed, ten, letters), F.lit("@"),
                                             _respelled(F.regexp_replace(domain, r"\.[^.]*$", ""), F.sha2(F.concat(F.lit(key), F.lower(domain)), 256), ten, letters),
                                             F.lit(".example")))
            .when(kind == "secret", _respelled(value, seed, ten, "abcdef"))
            .when(kind == "address", F.array_join(parts, "."))
            .when(kind.endswith("name"), _name(value, kind, seed, attempt))
            .when(kind == "phone", F.concat(F.when(F.length(F.regexp_replace(value, r"\D", "")) > 10, country).otherwise(""),
                                            _respelled(F.when(F.length(F.regexp_replace(value, r"\D", "")) > 10, F.substring(value, F.length(country) + 1, F.length(value))).otherwise(value), seed, ten, letters)))
            .otherwise(F.concat(F.substring(value, 1, 1), _respelled(F.substring(value, F.lit(2), F.length(value)), seed, ten, letters))))


def assigned_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``new``: the surrogate of every distinct mention in ``mentions`` (``kind``, ``value``).

    Mentions of one entity get the same draw. A draw that another entity has too, or that is
    itself an entity of the table, is repeated with the next attempt's number until none collides.
    """
    values = stored(mentions.distinct()
                    .withColumn("entity", F.concat_ws("|", "kind", _canonical(F.col("kind"), F.col("value")))), "surrogates")
    real = values.select("entity").distinct()
    open_, free, attempt = values.groupBy("entity").agg(F.min("kind").alias("kind"), F.min("value").alias("value")), None, 0
    while True:
        new = surrogate(F.col("kind"), F.col("value"), key, F.lit(attempt))
        drawn = stored(open_.withColumn("draw", F.concat_ws("|", "kind", _canonical(F.col("kind"), new))), "surrogates")
        taken = real.select(F.col("entity").alias("draw"))
        taken = taken if free is None else taken.union(free.select("draw"))
        owners = drawn.groupBy("draw").agg(F.min("entity").alias("entity")).join(taken, "draw", "left_anti")
        won = drawn.join(owners, ["draw", "entity"], "left_semi").select("entity", "draw", F.lit(attempt).alias("attempt"))
        free = stored(won if free is None else free.union(won), "surrogates")
        open_ = drawn.drop("draw").join(free, "entity", "left_anti")
        if open_.isEmpty():
            return values.join(free, "entity").select("kind", "value", surrogate(F.col("kind"), F.col("value"), key, F.col("attempt")).alias("new"))
        attempt += 1


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_replaced``.

    Finds e-mail addresses, IP addresses, phone and social security numbers, card numbers with a right check digit, secret keys
    and names after a title. An entity has one surrogate throughout the table, whatever the
    spelling of its mentions, and no two entities share one or get one that is itself an entity of
    the table. Surnames and first names are entities of their own. Surrogates depend on ``key``, which must be kept secret, and on these checks. Texts
    without personal data, null and empty ones included, stay as they are. One row for each input
    row; other columns are untouched, except that a column ``n_replaced`` is replaced.

    Only texts with personal data are written out and shuffled; the others pass straight through.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    docs = docs.select(*columns)
    private = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    marked = stored(docs.where(private).select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                                               F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found")), "surrogates")
    each = marked.select("row", F.posexplode("found").alias("at", "mention")).select("row", "at", F.posexplode(_parts(F.col("mention"))).alias("part", "one"))
    mentions = each.select("row", "at", "part", "one.*")
    new = assigned_surrogates(mentions.where("kind <> 'kept'").select("kind", "value"), key)
    replacement = F.struct("at", "part", F.concat("lead", F.coalesce("new", F.lit(""))).alias("new"))
    per_row = mentions.join(new, ["kind", "value"], "left").groupBy("row").agg(
        F.array_sort(F.collect_list(replacement)).alias("new"), F.count_if(F.expr("part = 0 AND kind <> 'kept'")).cast("int").alias("n_replaced"))
    between = F.split("doc.text", ANY, -1)
    pieces = F.transform("new", lambda one: F.concat(F.when(one["part"] == 0, F.get(between, one["at"])).otherwise(""), one["new"]))
    text = F.concat(F.array_join(pieces, ""), F.element_at(between, -1))
    replaced = marked.join(per_row, "row").select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns),
                                                  "n_replaced")
    return docs.where(~private).withColumn("n_replaced", F.lit(0)).unionByName(replaced)
