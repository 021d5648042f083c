"""Replace private data in texts with keyed surrogates of the same kind and format.

A surrogate is a keyed permutation of the entity within its format: digits become digits, letters
letters of the same case and script, vowels vowels, given names names of the same gender. The same
entity always gets the same surrogate, so references stay linked across texts, and different
entities of a format never share one. Where two entities of a text that are read as different kinds
would still collide, the later one is permuted again.

Names are found behind a title or by a common given name before a capitalised word. Every other
mention of a part of a found name in the same text gets that part's surrogate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = ("0123456789",)
LETTERS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Vowels and consonants apart, so that names stay readable; accented letters among themselves.
NAME_LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)

#: Common given names by gender and script.
GIVEN_NAMES = (
    ("Anna", "Maria", "Laura", "Sarah", "Emma", "Julia", "Clara", "Alice", "Elena", "Sofia", "Nora", "Eva", "Marie", "Lucia"),
    ("John", "Peter", "Paul", "David", "Thomas", "Martin", "Daniel", "Robert", "James", "Carlos", "Pierre", "Hans", "Luis", "Mark"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Татьяна", "Светлана"),
    ("Иван", "Сергей", "Дмитрий", "Алексей", "Андрей", "Михаил", "Николай", "Павел"),
)
#: The first letters are tested before the alternatives, which saves most of the search.
TITLES = r"(?=[DFHMSГ])(?:Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Господин|Госпожа)"
#: A common given name; its first letter is tested before the alternatives too.
GIVEN = rf"(?=[{''.join(sorted({name[0] for names in GIVEN_NAMES for name in names}))}])(?:{'|'.join(name for names in GIVEN_NAMES for name in names)})"
NAME = (rf"(?<!\p{{L}})(?:{TITLES}\.? \p{{Lu}}\p{{L}}+(?: (?!{TITLES}\b)\p{{Lu}}\p{{L}}+)?|{GIVEN} (?!{TITLES}\b)\p{{Lu}}\p{{L}}+)")
TITLE_BEFORE = rf"^{TITLES}\.? |^"


class Kind(NamedTuple):
    """What to find, and which start and end of a match stay as they are."""

    name: str
    pattern: str
    kept_start: str = "^"
    kept_end: str = "$"
    letters: tuple[str, ...] = DIGITS + LETTERS


OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: In order of precedence.
KINDS = (
    Kind("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", kept_end=r"\.[^.]*$"),
    Kind("access_key", r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])", kept_start="^AKIA"),
    Kind("password", r"(?i:password|passwd|pwd|secret)\s?[=:]\s?[^\s\"']+", kept_start=r"^[^=:]*[=:]\s?"),
    Kind("hex_token", r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])", letters=("0123456789", "abcdef")),
    Kind("ip_address", rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)"),
    Kind("phone", r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\w)|(?<!\w)\(?\d{3}\)?[ -]\d{3}-\d{4}(?!\w)", kept_start=r"^\+\d{1,3}(?=[ (-])|^"),
    Kind("national_id", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    Kind("card", r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])"),
    Kind("name", NAME, kept_start=TITLE_BEFORE, letters=NAME_LETTERS),
)
#: Every entity holds a digit, an @, an equals sign, a colon, a title or a given name; other texts are left alone.
_HINT = rf"[0-9@=:]|{TITLES}|{GIVEN} "
#: Between a letter and anything else.
_WORD_EDGE = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"


def _shift(element: Column, alphabet_size: int, key: str, before: Column) -> Column:
    """The element moved round its alphabet by a keyed amount that depends on all before it."""
    return F.pmod(element + F.pmod(F.xxhash64(F.lit(key), before), F.lit(alphabet_size)), F.lit(alphabet_size)).cast("int")


def _permute(text: Column, letters: tuple[str, ...], key: str) -> Column:
    """A keyed permutation of all strings of one format. One pass forward and one backward make each
    character depend on all others."""
    def step(state: Column, char: Column) -> Column:
        new = char
        for alphabet in letters:
            place = F.instr(F.lit(alphabet), char)
            moved = F.substring(F.lit(alphabet), _shift(place - 1, len(alphabet), key, state["seen"]) + 1, F.lit(1))
            new = F.when(place > 0, moved).otherwise(new)
        return F.struct(F.concat(state["seen"], char).alias("seen"), F.concat(state["made"], new).alias("made"))

    start = F.struct(F.lit("").alias("seen"), F.lit("").alias("made"))
    for _ in range(2):
        text = F.reverse(F.aggregate(F.filter(F.split(text, ""), lambda c: c != ""), start, step, lambda state: state["made"]))
    return text


def _permute_octets(address: Column, key: str) -> Column:
    octets = F.split(address, r"\.")
    start = F.array().cast("array<string>")
    for _ in range(2):
        def step(state: Column, octet: Column) -> Column:
            seen = F.concat(state["seen"], octet, F.lit("."))
            return F.struct(seen.alias("seen"), F.array_append(state["made"], _shift(octet.cast("int"), 256, key, state["seen"]).cast("string")).alias("made"))
        octets = F.reverse(F.aggregate(octets, F.struct(F.lit("").alias("seen"), start.alias("made")), step, lambda state: state["made"]))
    return F.array_join(octets, ".")


def _check_sum(number: Column) -> Column:
    """Luhn sum of the digits of a number."""
    digits = F.transform(F.filter(F.split(F.reverse(number), ""), lambda c: c.rlike("[0-9]")), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(digits, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _permute_card(number: Column, key: str) -> Column:
    """Permutes all digits but the last, which then keeps the check sum as it was."""
    body = _permute(F.regexp_replace(number, r"\d$", ""), DIGITS, key)
    last = F.pmod(_check_sum(number) - _check_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return F.concat(body, last.cast("string"))


def _next_last_letter(word: Column) -> Column:
    """The word with its last letter moved on by one in its alphabet."""
    last = F.right(word, F.lit(1))
    new = last
    for alphabet in NAME_LETTERS:
        place = F.instr(F.lit(alphabet), last)
        new = F.when(place > 0, F.substring(F.lit(alphabet), F.pmod(place, F.lit(len(alphabet))) + 1, F.lit(1))).otherwise(new)
    return F.concat(F.substring(word, F.lit(1), F.length(word) - 1), new)


def _permute_name(name: Column, key: str) -> Column:
    def word(part: Column) -> Column:
        # A permutation leaves a few short names as they are; these get another last letter.
        new = F.transform(F.array(_permute(part, NAME_LETTERS, key)), lambda made: F.when(made == part, _next_last_letter(part)).otherwise(made))[0]
        for names in GIVEN_NAMES:
            table = F.array(*map(F.lit, names))
            place = F.array_position(table, part)
            # One shift per list, never by none or all of it, so that every name changes.
            ahead = 1 + F.pmod(F.xxhash64(F.lit(key), F.lit(names[0])), F.lit(len(names) - 1))
            new = F.when(place > 0, F.get(table, F.pmod(place - 1 + ahead, F.lit(len(names))).cast("int"))).otherwise(new)
        return new

    return F.array_join(F.transform(F.split(name, " "), word), " ")


def surrogate(entity: Column, key: str) -> Column:
    """The keyed replacement of one detected entity."""
    out = entity
    for kind in reversed(KINDS):
        start = F.regexp_extract(entity, kind.kept_start, 0)
        end = F.regexp_extract(entity, kind.kept_end, 0)
        middle = F.substring(entity, F.length(start) + 1, F.length(entity) - F.length(start) - F.length(end))
        if kind.name == "ip_address":
            new = _permute_octets(middle, key)
        elif kind.name == "card":
            new = _permute_card(middle, key)
        elif kind.name == "name":
            new = _permute_name(middle, key)
        else:
            new = _permute(middle, kind.letters, key)
        out = F.when(entity.rlike(f"^(?:{kind.pattern})$"), F.concat(start, new, end)).otherwise(out)
    return out


def _name_parts(entities: Column, surrogates: Column) -> Column:
    """Distinct (part, new) of all names among the entities."""
    def parts(pair: Column) -> Column:
        start = F.length(F.regexp_extract(pair["entity"], TITLE_BEFORE, 0)) + 1
        old, new = (F.split(F.substr(pair[c], start), " ") for c in ("entity", "surrogate"))
        return F.zip_with(old, new, lambda part, made: F.struct(part.alias("part"), made.alias("new")))

    pairs = F.zip_with(entities, surrogates, lambda e, n: F.struct(e.alias("entity"), n.alias("surrogate")))
    names = F.filter(pairs, lambda pair: pair["entity"].rlike(f"^(?:{NAME})$"))
    return F.array_distinct(F.flatten(F.transform(F.array_distinct(names), parts)))


def _replace_mentions(plain: Column, parts: Column, new: Column) -> Column:
    """``plain`` with every whole word that is one of ``parts`` replaced by its surrogate."""
    def word(w: Column) -> Column:
        return F.coalesce(F.get(new, F.array_position(parts, w).cast("int") - 1), w)

    return F.when(F.size(parts) > 0, F.array_join(F.transform(F.split(plain, _WORD_EDGE, -1), word), "")).otherwise(plain)


def replace_private_data(docs: DataFrame, key: str, text: str = "text", report: str | None = None) -> DataFrame:
    """``docs`` with private data in the column ``text`` replaced; other columns and rows stay.

    ``key`` is the secret that surrogates depend on. ``report`` names an optional column, new
    or replaced, with the number of entities replaced, not counting further mentions of parts of a name. Texts without any, and null texts, are unchanged.
    """
    pattern = "|".join(f"(?:{k.pattern})" for k in KINDS)
    # Other columns wait in a struct, where their names cannot clash.
    boxed = docs.select(F.struct("*").alias("row"), F.col(text).alias("whole"))
    whole = F.col("whole")
    entities = F.when(whole.rlike(_HINT), F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = boxed.withColumn("_entities", entities)
    made = found.withColumn("_surrogates", F.transform("_entities", lambda e: surrogate(e, key)))
    # Equal counts of distinct entities and surrogates prove that none collide.
    distinct = F.size(F.array_distinct("_entities")) == F.size(F.array_distinct("_surrogates"))

    def apart(new: Column, i: Column) -> Column:
        first = F.array_position("_surrogates", new).cast("int") - 1
        return F.when(F.get("_entities", first) == F.get("_entities", i), new).otherwise(surrogate(new, key))

    checked = made.withColumn("_surrogates", F.when(distinct, F.col("_surrogates")).otherwise(F.transform("_surrogates", apart)))
    checked = checked.withColumn("_names", _name_parts(F.col("_entities"), F.col("_surrogates")))
    checked = checked.withColumn("_parts", F.transform("_names", lambda n: n["part"])).withColumn("_new_parts", F.transform("_names", lambda n: n["new"]))
    between = F.transform(F.split(whole, pattern, -1), lambda plain: _replace_mentions(plain, F.col("_parts"), F.col("_new_parts")))
    pieces = F.zip_with(between, "_surrogates", lambda plain, new: F.concat(plain, F.coalesce(new, F.lit(""))))
    done = F.when(F.size("_entities") > 0, F.array_join(pieces, "")).otherwise(whole).alias(text)
    columns = [done if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != report]
    if report:
        columns.append(F.greatest(F.size("_entities"), F.lit(0)).cast("long").alias(report))
    return checked.select(*columns)


def documents_without_private_data(spark, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with its private data replaced."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return replace_private_data(docs, key="documents", report="n_replaced")
