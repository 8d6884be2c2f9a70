"""Replace personal data by keyed surrogates that keep its type, format, script and gender.

The same e-mail address, number or name gets the same surrogate in every document, and different ones
get different surrogates: candidates are drawn from a secret key and checked against each other and
against the real values of the corpus; what collides is drawn again.  Numbers keep their punctuation,
valid card numbers stay valid, names keep their title's gender, their script and their case, and a
surname alone gets the same surrogate as within a full name.

A title shows that a name follows.  The names found so are then replaced wherever else they stand in the
same document, with or without a title.

Everything runs as DataFrame expressions.  Only distinct values take part in the checks, and equal texts
collapse before surrogates are brought back to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from battlelake.session import write_and_read

_MALE = r"Mr|Herr|Monsieur|Señor|Sr|Don|Господин|г-н"
_FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Doña|Госпожа|г-жа"
TITLES = rf"(?:{_MALE}|{_FEMALE}|Dr|Prof)\.? "
#: An address's name has at most 64 characters, which also bounds the search in long texts without spaces.
EMAIL = r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
ADDRESS = r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\p{N})"
#: Payment cards begin with 22 to 27 or 3 to 6; their check digit is tested apart.
CARD = r"(?<![\p{N}-])(?:2[2-7]|[3-6]\d)\d\d(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{N}-])"
SOCIAL = r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])"
#: What makes digits a telephone number: a country code, an area code in brackets, a usual national grouping, or a word before them.
_PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}",
    r"\+\d{1,3}[ .-]?\d{2,4}[ .-]?\d{3,4}[ .-]?\d{3,4}",
    r"\+\d{1,3}[ .-]?\d(?:[ .-]?\d\d){4}",
    r"\d{3}[.-]\d{3}[.-]\d{4}",
    r"0\d(?:[ .-]\d\d){4}",
    r"(?=\d)(?<=(?i:\b(?:tel|telephone|phone|call|mobile|fax)[.:]{0,2} ?))\d(?:[ .-]?\d){6,14}",
)
PHONE = rf"(?=[+(\d])(?<![\p{{N}}+])(?:{'|'.join(_PHONES)})(?![\p{{N}}-])"
#: A capitalised word, without the ending of a genitive.
WORD = r"\p{Lu}(?:[\p{L}-]|['’](?=\p{L})(?!s(?!\p{L})))+"
NAME = rf"(?<!\p{{L}}){TITLES}{WORD}(?: {WORD}){{0,2}}"
#: All kinds in one pattern; the first that fits wins.
PERSONAL = "|".join((EMAIL, ADDRESS, CARD, SOCIAL, PHONE, NAME))

GIVEN_NAMES = {
    "male": "Adam Ben Carl David Erik Felix George Hugo Ivan Jack Karl Leo Martin Noah Oscar Paul Robert Simon Thomas Victor".split(),
    "female": "Anna Bella Clara Diana Emma Flora Greta Helen Irene Julia Karin Laura Maria Nina Olga Paula Rosa Sofia Tina Vera".split(),
}
GIVEN_NAMES["other"] = ["Alex", "Andrea", "Chris", "Dana", "Jamie", "Kim", "Nicola", "Robin", "Sam", "Sasha"]
_SYLLABLES = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]
_LATIN, _CYRILLIC = "abdefgiklmnoprstuvz", "абдефгиклмнопрстувз"


def matches(text: Column) -> Column:
    """All matches of :data:`PERSONAL` in a text.  The full pattern is slow, so only texts with a digit, an @ or a title meet it."""
    titles = [t for group in (_MALE, _FEMALE, "Dr|Prof") for t in group.split("|")]
    likely = text.rlike("[0-9@]")
    for title in titles:
        likely = likely | text.contains(f"{title} ") | text.contains(f"{title}. ")
    return F.when(likely, F.regexp_extract_all(text, F.lit(f"({PERSONAL})"), F.lit(1))).otherwise(F.array().cast("array<string>"))


def is_personal(found: Column) -> Column:
    """Whether a match is what it looks like: a card number needs a valid check digit."""
    return (kind(found) != "card") | F.call_function("luhn_check", F.regexp_replace(found, r"\D", ""))


def kind(found: Column) -> Column:
    """The type of a matched value."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), "email").when(whole(r"\d{1,3}(?:\.\d{1,3}){3}"), "address").when(whole(SOCIAL), "social")
            .when(whole(CARD), "card").when(found.rlike(r"^[\d+(]"), "phone").otherwise("name"))


def parts(found: Column) -> Column:
    """What a matched value consists of: itself, or for a name its words behind the title.

    Each part has its type, its canonical form, which equal values share, and its raw text.
    """
    single = F.struct(kind(found).alias("kind"), F.when(found.contains("@"), F.lower(found)).when(kind(found) == "address", found)
                      .otherwise(F.regexp_replace(found, r"\D", "")).alias("value"), found.alias("raw"))
    words = F.split(F.regexp_replace(found, f"^{TITLES}", ""), " ")
    gender = F.when(found.rlike(rf"^(?:{_MALE})\.? "), "given male").when(found.rlike(rf"^(?:{_FEMALE})\.? "), "given female").otherwise("given other")
    named = F.transform(words, lambda word, k: F.struct(F.when(k == F.size(words) - 1, "surname").otherwise(gender).alias("kind"), F.lower(word).alias("value"), word.alias("raw")))
    return F.when(kind(found) == "name", named).otherwise(F.array(single))


def candidate(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """The surrogate that a key draws for a canonical value."""
    draw = F.sha2(F.concat_ws("\0", F.lit(key), kind, value, attempt.cast("string")), 256)
    number = lambda start, size=6: F.conv(F.substring(draw, start, size), 16, 10).cast("bigint")
    digits = F.translate(draw, "abcdef", "283746")
    length = F.length(value)
    # countries' codes, a card's issuer and the like lead the number, and stay
    lead = F.when(kind == "card", 1).when(kind == "phone", F.greatest(length - 10, F.lit(0))).otherwise(0)
    drawn = F.concat(F.substring(value, F.lit(1), lead), F.substring(digits, F.lit(1), length - lead))
    body = F.substring(drawn, F.lit(1), length - 1)
    checked = F.filter(F.array(*[F.concat(body, F.lit(str(d))) for d in range(10)]), lambda n: F.call_function("luhn_check", n))[0]
    address = F.concat_ws(".", 1 + number(1) % 223, number(7) % 256, number(13) % 256, 1 + number(19) % 254)
    email = F.concat(F.lit("user"), F.substring(draw, 1, 12), F.lit("@example."), F.when(value.endswith(".org"), "org").when(value.endswith(".net"), "net").otherwise("com"))
    syllable = lambda start: F.array(*map(F.lit, _SYLLABLES))[(number(start) % len(_SYLLABLES)).cast("int")]
    # each new attempt may use a longer name, so there is always room
    surname = F.concat(*[syllable(k) for k in (1, 7, 13)], F.when(attempt > 0, syllable(19)).otherwise(""), F.when(attempt > 2, F.translate(F.substring(draw, 30, 20), "0123456789", "aeiounrlst")).otherwise(""))
    given = F.lit(None).cast("string")
    for gender, names in GIVEN_NAMES.items():
        name = F.lower(F.array(*map(F.lit, names))[(number(1) % len(names)).cast("int")])
        given = F.when(kind == f"given {gender}", F.when(attempt == 0, name).otherwise(F.concat(name, F.lit("-"), syllable(7), syllable(13), F.when(attempt > 1, surname).otherwise("")))).otherwise(given)
    name = F.coalesce(given, surname)
    name = F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(name, _LATIN, _CYRILLIC)).otherwise(name)
    return (F.when(kind == "email", email).when(kind == "address", address).when((kind == "card") & F.call_function("luhn_check", value), checked)
            .when(kind.isin("card", "phone", "social"), drawn).otherwise(name))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value): no surrogate serves twice or is a real value of its type."""
    drawn = values.select("kind", "value", F.lit(0).alias("attempt"))
    while True:
        drawn = write_and_read(drawn.withColumn("surrogate", candidate(key, F.col("kind"), F.col("value"), F.col("attempt"))), "surrogates")
        claims = drawn.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("claims"), F.min(F.struct("attempt", "value")).alias("winner")).where("claims > 1")
        real = drawn.select("kind", F.col("value").alias("surrogate")).withColumn("real", F.lit(True))
        judged = drawn.join(claims, ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left")
        lost = F.coalesce("real", F.lit(False)) | F.coalesce(F.col("winner.value") != F.col("value"), F.lit(False))
        judged = write_and_read(judged.select("kind", "value", "attempt", "surrogate", lost.alias("lost")), "surrogates")
        if judged.where("lost").isEmpty():
            return judged.select("kind", "value", "surrogate")
        drawn = judged.select("kind", "value", (F.col("attempt") + F.col("lost").cast("int")).alias("attempt"))


def _formatted(kind: Column, raw: Column, surrogate: Column) -> Column:
    """A surrogate in the format of the raw text: its punctuation, or its case."""
    digits = F.array_join(F.transform(F.split(raw, ""), lambda c, k: F.when(c.rlike(r"\d"), F.substring(
        surrogate, F.length(F.regexp_replace(F.substring(raw, F.lit(1), k + 1), r"\D", "")), F.lit(1))).otherwise(c)), "")
    cased = F.when((raw == F.upper(raw)) & (F.length(raw) > 1), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    return F.when(kind.isin("card", "phone", "social"), digits).when(kind.isin("email", "address"), surrogate).otherwise(cased)


def _known(names: Column, word: Column) -> Column:
    """The surrogate of a word that is one of a document's ``names``, or null."""
    return F.get(F.filter(names, lambda name: name["value"] == F.lower(word)), F.lit(0))["surrogate"]


def _without_names(text: Column, names: Column) -> Column:
    """``text`` with the words that are among ``names`` replaced."""
    pattern = rf"(?<!\p{{L}}){WORD}"
    words = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    swapped = F.transform(words, lambda word: F.coalesce(_formatted(F.lit("name"), word, _known(names, word)), word))
    return F.array_join(F.flatten(F.zip_with(F.split(text, pattern, -1), F.concat(swapped, F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")


def _count_names(text: Column, names: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(rf"(?<!\p{{L}})({WORD})"), F.lit(1))
    return F.size(F.filter(words, lambda word: _known(names, word).isNotNull()))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and the new column ``n_replaced``.

    All rows and other columns stay; a null text stays null and has nothing to replace.
    Each word of a name that is repeated without its title counts as one.
    """
    text = F.col(text_col)
    matched = matches(text)
    found = F.filter(matched, is_personal)
    text_keys = [F.xxhash64(text).alias("__k1"), F.xxhash64(F.lit(1), text).alias("__k2")]
    seen = docs.select(*text_keys, F.explode(F.array_distinct(found)).alias("found")).distinct()
    seen = write_and_read(seen.select("*", F.posexplode(parts(F.col("found"))).alias("place", "part")).select("__k1", "__k2", "found", "place", "part.*"), "personal-data")
    values = seen.select("found", "place", "kind", "value", "raw").distinct()
    # a given name behind a title without gender is that of a person who has one elsewhere
    gendered = values.where(F.col("kind").isin("given male", "given female")).groupBy("value").agg(F.min("kind").alias("gendered"))
    known = F.when(F.col("kind") == "given other", F.coalesce("gendered", "kind")).otherwise(F.col("kind"))
    values = write_and_read(values.join(gendered, "value", "left").withColumn("kind", known).drop("gendered"), "personal-data")
    surrogates = assign_surrogates(values.select("kind", "value").distinct(), key)

    word = F.struct("place", _formatted(F.col("kind"), F.col("raw"), F.col("surrogate")).alias("word"), "value", "kind", "surrogate")
    values = values.join(surrogates, ["kind", "value"])
    title = F.regexp_extract("found", f"^{TITLES}", 0)
    values = values.groupBy("found").agg(F.array_sort(F.collect_list(word)).alias("words")).select(
        "found", F.concat(title, F.array_join("words.word", " ")).alias("surrogate"),
        F.transform(F.filter("words", lambda w: w["kind"].startswith("given") | (w["kind"] == "surname")), lambda w: F.struct(
            w["value"].alias("value"), w["kind"].alias("kind"), w["surrogate"].alias("surrogate"))).alias("names"))
    by_text = seen.select("__k1", "__k2", "found").distinct().join(values, "found").groupBy("__k1", "__k2").agg(
        F.map_from_entries(F.collect_list(F.struct("found", "surrogate"))).alias("__map"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("__names"))

    # texts without personal data, nearly all, need no join
    clean = F.coalesce(F.size(found) == 0, F.lit(True))
    plain = docs.where(clean).withColumn("__n", F.lit(0)).select(*docs.columns, F.col("__n").alias("n_replaced"))
    marked = docs.where(~clean).select("*", *text_keys).join(by_text, ["__k1", "__k2"])
    marked = marked.withColumn("__between", F.split(text, f"(?:{PERSONAL})", -1))
    between, names = F.col("__between"), F.col("__names")
    named = F.size(names) > 0
    cleaned = F.when(named, F.transform(between, lambda part: _without_names(part, names))).otherwise(between)
    repeats = F.when(named, F.aggregate(between, F.lit(0), lambda n, part: n + _count_names(part, names))).otherwise(0)
    swapped = F.concat(F.transform(matched, lambda match: F.coalesce(F.try_element_at("__map", match), match)), F.array(F.lit("")))
    whole = F.array_join(F.flatten(F.zip_with(cleaned, swapped, lambda a, b: F.array(a, b))), "")
    return plain.unionByName(marked.select(
        *[whole.alias(c) if c == text_col else marked[c] for c in docs.columns], (F.size(found) + repeats).alias("n_replaced")))
