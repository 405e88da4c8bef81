"""Replacing personal data by surrogates of the same kind and format, in Spark SQL functions only.

A surrogate follows from a secret key and the entity, so an entity has the
same surrogate wherever it stands, also where it is written with other
separators or in other case. Phone and card numbers are exchanged one to one
among the numbers of their length, so no two ever share a surrogate. All
other entities are checked at once: where two share a surrogate, all but the
first draw again, and what they draw from grows with each draw, so there is
enough for any number of people. Given and family names are entities of their
own, which keeps a family's name the same for all of its members and wherever
a document names them again without a title.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.session import stored

# Forms of address by the gender they tell.
MALE = ("Mr", "Sir", "Monsieur", "Herr", "Señor", "Sr", "Don", "господин", "г-н")
FEMALE = ("Mrs", "Ms", "Miss", "Madame", "Mme", "Mlle", "Frau", "Señora", "Sra", "Doña", "госпожа", "г-жа")
EITHER = ("Dr", "Doctor", "Prof", "Professor", "Docteur", "Doktor", "доктор", "профессор")
# In capitals these mean other things as well.
NEVER_CAPITALS = ("Ms", "Sr", "Don")


def titles(*forms: str) -> str:
    capitals = [t.upper() for t in forms if t not in NEVER_CAPITALS]
    return rf"(?:{'|'.join([*forms, *capitals])})\.? "


TITLE = titles(*MALE, *FEMALE, *EITHER)
# A capitalised name, with what follows an apostrophe or hyphen but for a genitive s.
NAME = r"(?<!\p{L})\p{Lu}(?:\p{L}++|['’]\p{L}++)(?:['’-](?!s(?!\p{L}))\p{L}++){0,5}+"
INITIALS = r"(?:\p{Lu}\.){1,5}"
# Patterns by kind of entity; where several match, the first counts. None looks at a character more than a few times.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++(?<!\.)@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,126}",
    "secret": r"\b(?=[a-fA-F]*+\d)[0-9a-fA-F]{32,}+\b",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "phone": r"\+\d{1,3}(?:[ .-]?\(?\d{1,5}\)?){2,5}(?!\d)",
    "number": r"(?<![\p{L}\d])(?:\d{3}-\d{2}-\d{4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}|\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\d])",
    "name": rf"(?<!\p{{L}}){TITLE}(?:{INITIALS} ){{0,3}}+{NAME}(?: {NAME})?+",
}
ANY = "|".join(PATTERNS.values())

# Given names by script and gender, and the parts that family names are made of.
GIVEN = {
    ("latin", "m"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Leon", "Martin", "Oscar", "Paul", "Robert", "Simon", "Victor"),
    ("latin", "f"): ("Alice", "Bella", "Clara", "Diana", "Elena", "Flora", "Helen", "Irene", "Laura", "Maria", "Nora", "Olga", "Paula", "Rosa", "Vera"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Иван", "Олег", "Павел"),
    ("cyrillic", "f"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"),
}
FAMILY = {
    "latin": (("Bar", "Cor", "Dal", "Fen", "Gar", "Hol", "Kel", "Lor", "Mar", "Nor", "Pel", "Ros", "Sal", "Tor", "Val", "Wen"),
              ("a", "be", "di", "go", "le", "mi", "no", "pa", "ri", "so", "ta", "vi"), ("n", "ck", "der", "ler", "man", "ner", "sen", "ton", "well")),
    "cyrillic": (("Бел", "Вол", "Гор", "Дем", "Кар", "Лад", "Мир", "Сол"), ("а", "е", "и", "о"), ("нов", "ров", "тов", "мов")),
}
# Alphabets that letters are drawn from; a letter stays within its own.
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "áàâäãåçéèêëíìîïñóòôöõúùûü", "абвгдежзиклмнопрстуфхцчшщэюя", "αβγδεζηθικλμνξοπρστυφχψω")


def kind(entity: Column) -> Column:
    out = F.lit("number")
    for name, pattern in reversed(PATTERNS.items()):
        out = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(out)
    return out


def drawn(secret: str, seed: Column, attempt: Column, what: Column | str, among: int) -> Column:
    """A number below `among` that only the key tells."""
    hashed = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(secret), seed, attempt.cast("string"), F.lit(what) if isinstance(what, str) else what), 256), 1, 12), 16, 10)
    return F.pmod(hashed.cast("long"), F.lit(among)).cast("int")


def pick(choices: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), index + 1)


# How two halves of a number change each other: forwards, a shift, and backwards again, which leaves no number as it was.
MIXING, SHIFT = 6, -1
STEPS = [*((i, 1) for i in range(MIXING)), (SHIFT, 1), *((i, -1) for i in reversed(range(MIXING)))]


def exchanged(secret: str, digits: Column) -> Column:
    """Digits exchanged one to one for others of equal length, never for themselves; up to 28 digits."""
    n = F.length(digits)
    left, right = F.floor(n / 2).cast("int"), F.ceil(n / 2).cast("int")
    below = [F.pow(F.lit(10), x).cast("long") for x in (left, right)]

    def key(i: Column, half: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(secret), n.cast("string"), i.cast("string"), half.cast("string")), 256), 1, 12), 16, 10).cast("long")

    def step(halves: Column, turn: Column) -> Column:
        i, sign, a, b = turn["i"], turn["sign"], halves["a"], halves["b"]
        # The shift is the same for all numbers of a length, and not 0.
        shift = F.when(i == SHIFT, 1 + F.pmod(key(i, F.lit(0)), below[1] - 1)).when(i % 2 == 1, sign * F.pmod(key(i, a), below[1])).otherwise(0)
        return F.struct(F.pmod(a + F.when((i != SHIFT) & (i % 2 == 0), sign * F.pmod(key(i, b), below[0])).otherwise(0), below[0]).alias("a"),
                        F.pmod(b + shift, below[1]).alias("b"))

    start = F.struct(F.coalesce(F.substring(digits, F.lit(1), left).try_cast("long"), F.lit(0).cast("long")).alias("a"),
                     F.substring(digits, left + 1, right).cast("long").alias("b"))
    turns = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(sign).cast("long").alias("sign")) for i, sign in STEPS])
    return F.aggregate(turns, start, step, lambda h: F.concat(F.lpad(h["a"].cast("string"), left, F.lit("0")), F.lpad(h["b"].cast("string"), right, F.lit("0"))))


def replaced_characters(secret: str, entity: Column, seed: Column, attempt: Column) -> Column:
    """Each digit and letter drawn anew from its own kind."""
    def one(c: Column, i: Column) -> Column:
        at = i.cast("string")
        out = F.when(c.rlike("[0-9]"), drawn(secret, seed, attempt, at, 10).cast("string"))
        for letters in ALPHABETS:
            out = out.when(F.instr(F.lit(letters), c) > 0, F.substring(F.lit(letters), drawn(secret, seed, attempt, at, len(letters)) + 1, F.lit(1)))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(entity, ""), one), "")


def grown(attempt: Column, part: Callable[[Column], Column], between: str = "") -> Column:
    """One drawn part more with each attempt, after the first."""
    return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.when(i > 0, F.concat(F.lit(between), part(i))).otherwise("")), "")


def surrogate(secret: str, kind: Column, entity: Column, seed: Column, attempt: Column) -> Column:
    """The surrogate of an entity in its plain form, which is in lower case; `seed` is its hash."""
    def one(what: Column | str, choices: tuple[str, ...]) -> Column:
        return pick(choices, drawn(secret, seed, attempt, what, len(choices)))

    address = F.array_join(F.transform(F.split(entity, r"\."), lambda _, i: (drawn(secret, seed, attempt, i.cast("string"), 254) + 1).cast("string")), ".")
    secret_text = F.array_join(F.transform(F.split(entity, ""), lambda _, i: F.lower(F.hex(drawn(secret, seed, attempt, i.cast("string"), 16)))), "")
    email = F.concat(replaced_characters(secret, F.substring_index(entity, "@", 1), seed, attempt),
                     grown(attempt, lambda i: one(F.concat(F.lit("more"), i.cast("string")), tuple(ALPHABETS[0]))), F.lit("@"),
                     replaced_characters(secret, F.regexp_extract(entity, r"@(.*)\.[^.]*$", 1), seed, attempt),
                     F.lit("."), F.substring_index(entity, ".", -1))
    name = None
    for script, parts in FAMILY.items():
        more = grown(attempt, lambda i, middle=parts[1]: one(F.concat(F.lit("more"), i.cast("string")), middle))
        new = F.concat(one("0", parts[0]), one("1", parts[1]), more, one("2", parts[2]))
        given = {"m": GIVEN[script, "m"], "f": GIVEN[script, "f"], "n": GIVEN[script, "m"] + GIVEN[script, "f"]}
        for gender, names in given.items():
            several = F.concat(one("0", names), grown(attempt, lambda i, names=names: one(i.cast("string"), names), "-"))
            new = F.when(kind == f"given {gender}", several).otherwise(new)
        name = new if name is None else F.when(entity.rlike(r"\p{IsCyrillic}"), new).otherwise(name)
    return F.when(kind == "email", email).when(kind == "address", address).when(kind == "secret", secret_text).otherwise(name)


def parts(entity: Column) -> Column:
    """What of an entity gets a surrogate, as (kind, text, key): itself, or each word of a name but for initials.

    `key` is what the surrogate is found by in a document.
    """
    gender = F.when(entity.rlike(f"^{titles(*MALE)}"), "m").when(entity.rlike(f"^{titles(*FEMALE)}"), "f").otherwise("n")
    words = name_words(entity)
    named = F.transform(words, lambda w, i: F.when(i == F.size(words) - 1, F.struct(F.lit("family").alias("kind"), w.alias("text"), F.lower(w).alias("key"))).otherwise(
        F.struct(F.concat(F.lit("given "), gender).alias("kind"), w.alias("text"), F.concat(F.lit(" "), F.lower(w)).alias("key"))))
    # The gender of a given name is that of its first title in the document.
    return F.when(entity.rlike(f"^{TITLE}"), F.filter(named, lambda p: ~p["text"].rlike(f"^{INITIALS}$"))).otherwise(
        F.array(F.struct(kind(entity).alias("kind"), entity.alias("text"), entity.alias("key"))))


def name_words(entity: Column) -> Column:
    return F.split(F.regexp_replace(entity, f"^{TITLE}", ""), " ")


def plain(kind: Column, entity: Column) -> Column:
    """What different spellings of one entity have in common."""
    return F.when(kind.isin("phone", "number"), F.regexp_replace(entity, "[^0-9]", "")).otherwise(F.lower(entity))


def written(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the entity's own format: its separators, its capitals."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    digits = F.aggregate(F.split(entity, ""), start, lambda done, c: F.struct(
        F.concat(done["text"], F.when(c.rlike("[0-9]"), F.substring(surrogate, done["next"], F.lit(1))).otherwise(c)).alias("text"),
        (done["next"] + c.rlike("[0-9]").cast("int")).alias("next")), lambda done: done["text"])
    mixed = F.array_join(F.zip_with(F.split(surrogate, ""), F.split(entity, ""), lambda new, c: F.when(c.rlike("[A-F]"), F.upper(new)).otherwise(new)), "")
    return (F.when(kind.isin("phone", "number"), digits).when(kind.isin("email", "secret") & in_capitals(entity), F.upper(surrogate))
            .when(kind == "secret", mixed).otherwise(surrogate))


def in_capitals(text: Column) -> Column:
    return (text == F.upper(text)) & (text != F.lower(text)) & (F.length(text) > 1)


def distinct_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, plain, surrogate) of all different entities (kind, plain), no two of a kind alike and none left as it was.

    Surrogates of e-mail addresses, secrets and family names are no entities of the corpus either.
    """
    digits = F.col("kind").isin("phone", "number")
    country = F.when(F.col("kind") == "phone", 1).otherwise(0)
    numbers = entities.where(digits).withColumn("surrogate", F.concat(
        F.substring("plain", F.lit(1), country), exchanged(secret, F.substring("plain", country + 1, F.length("plain")))))
    drawn_ = entities.where(~digits).withColumn("seed", F.sha2("plain", 256)).withColumn("attempt", F.lit(0))
    while True:
        named = stored(drawn_.withColumn("surrogate", surrogate(secret, F.col("kind"), F.col("plain"), F.col("seed"), F.col("attempt"))), "surrogates")
        alike = named.groupBy("kind", "surrogate").agg(F.min("plain").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        taken = named.where(F.col("kind").isin("email", "secret", "family")).select("kind", F.col("plain").alias("low")).distinct().withColumn("taken", F.lit(True))
        again = F.coalesce("taken", F.lit(False)) | (F.lower("surrogate") == F.col("plain")) | F.coalesce(F.col("first") != F.col("plain"), F.lit(False))
        judged = stored(named.withColumn("low", F.lower("surrogate")).join(alike, ["kind", "surrogate"], "left").join(taken, ["kind", "low"], "left")
                        .select("kind", "plain", "seed", "attempt", again.alias("again")), "judged")
        if judged.where("again").isEmpty():
            return named.drop("seed", "attempt").unionByName(numbers)
        drawn_ = judged.select("kind", "plain", "seed", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace every e-mail address, network address, phone, card or identity number, secret and titled name in `text`.

    Family names found after a title are replaced in the rest of their
    document as well. Returns the given columns and `n_replaced`, the entities
    replaced without such later mentions; a given column of that name is left
    out. Null texts stay null, texts without personal data stay as they are,
    and repeated rows are treated alike.
    """
    entities = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    keyed = docs.select(F.struct(F.xxhash64("text"), F.length("text")).alias("row"), "text", F.struct("*").alias("given"))
    found = keyed.select("row", F.explode(F.array_distinct(entities)).alias("entity")).distinct().select("row", F.explode(parts(F.col("entity"))).alias("part"))
    # A given name has one surrogate in a document, whatever titles it stands with.
    found = stored(found.groupBy("row", "part.key").agg(F.min("part").alias("part")).select(
        "row", "key", "part.kind", "part.text", plain(F.col("part.kind"), F.col("part.text")).alias("plain")), "entities")
    named = distinct_surrogates(found.select("kind", "plain").distinct(), secret)
    spelled = found.join(named, ["kind", "plain"]).select("row", "kind", "key", written(F.col("kind"), F.col("text"), F.col("surrogate")).alias("new"))
    maps = spelled.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("key", "new"))).alias("new"),
                                      F.max(F.col("kind") == "family").alias("people"))

    def name(word: Column, key: Column) -> Column:
        new = F.element_at("new", key)
        return F.when(new.isNull(), word).when(in_capitals(word), F.upper(new)).otherwise(new)

    def replaced(entity: Column) -> Column:
        words = name_words(entity)
        new = F.transform(words, lambda w, i: F.when(w.rlike(f"^{INITIALS}$"), F.upper(replaced_characters(secret, F.lower(w), F.lower(w), F.lit(0)))).otherwise(
            name(w, F.when(i == F.size(words) - 1, F.lower(w)).otherwise(F.concat(F.lit(" "), F.lower(w))))))
        return F.when(entity.rlike(f"^{TITLE}"), F.concat(F.regexp_extract(entity, f"^{TITLE}", 0), F.array_join(new, " "))).otherwise(
            F.coalesce(F.element_at("new", entity), F.lit("")))

    def rest(gap: Column) -> Column:
        names = F.regexp_extract_all(gap, F.lit(NAME), F.lit(0))
        return F.when(F.col("people"), F.array_join(F.zip_with(F.split(gap, NAME, -1), names, lambda between, w: F.concat(
            between, F.coalesce(name(w, F.lower(w)), F.lit("")))), "")).otherwise(gap)

    text = F.array_join(F.zip_with(F.split("text", ANY, -1), entities, lambda gap, e: F.concat(rest(gap), F.coalesce(replaced(e), F.lit("")))), "")
    out = keyed.join(maps, "row", "left")
    return out.select(*[F.when(F.col("new").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(f"given.`{c}`").alias(c)
                        for c in docs.columns if c != "n_replaced"],
                      F.when(F.col("new").isNull(), 0).otherwise(F.size(entities)).alias("n_replaced"))
