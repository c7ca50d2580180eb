"""Replace personal data in texts by surrogates of the same kind.

E-mail and IP addresses, phone, card and social security numbers, bank accounts (IBAN)
and names after a title or an introduction ("my name is") are replaced. Street
addresses, dates of birth and names in other places aren't detected. A surrogate follows from a secret key and the entity, so one
entity has the same surrogate everywhere. It keeps the entity's format: digits
stay digits in their places, phone numbers keep their country, addresses their
top-level domain, names their title's gender and their script. Surrogates that
meet each other, or an entity that occurs in the texts, are drawn again until all differ;
where few surrogates of a form exist, later draws are longer, so there are always enough.

Every part of a name is an entity of its own, so that a full name and a surname
alone still belong together. A text that names a person with a title has the
parts of that name replaced wherever they stand as capitalised words, also where
they mean something else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.staging import staged
from navlake.sources.tables import table_path

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![A-Za-z0-9._+-])[A-Za-z0-9._+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
IP6 = r"(?<![\w:])(?=[0-9A-Fa-f]{1,4}:)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![\w:])"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
CARD = r"(?<![\d+])(?:\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5}|3(?:0[0-5]|[68]\d)\d[ -]?\d{6}[ -]?\d{4})(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)"
# With dots, with an area code that starts with 0, and social security numbers.
NUMBER = r"(?<![\d.-])(?:\d{3}\.\d{3}\.\d{4}|0\d{2,4}[ /-]\d{6,8}|\d{3}-\d{2}-\d{4})(?![\d-]|\.\d)"
MEN, WOMEN = "Mr|Herr|Monsieur|Señor|Господин", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Госпожа"
RANKS = "Dr|Prof"
TITLE = rf"(?:{WOMEN}|{MEN})\.? (?:(?:{RANKS})\.? )*+"
PARTICLES = r"(?:(?:von|vom|van|zu|zur|zum|und|der|den|ter|ten|de|del|della|di|da|do|dos|das|du|des|la|las|le|los|y|al|el|bin|ibn|ben) |[dl]['’])*+"
# An initial with its dot, or a capitalised word of several letters, also with inner capitals.
PART = (rf"(?<!\p{{L}})(?!(?:{WOMEN}|{MEN}|{RANKS})(?!\p{{L}}))"
        r"(?:\p{Lu}\.|\p{Lu}(?:[\p{L}\p{M}]++|(?=['’]\p{Lu}))(?:['’]\p{Lu}[\p{L}\p{M}]*+)*+)")
NAME = rf"{PART}(?:(?:[ -]{PARTICLES}|(?<=\.)){PART})*+"
# The capital letter is looked for first, as looking back takes longer.
PHRASES = "[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m'appelle|[Mm]e llamo"
INTRODUCTION = rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{PHRASES}) )"
PERSON = rf"(?<!\p{{L}}){TITLE}{PARTICLES}{NAME}|{INTRODUCTION}{NAME}"
ENTITY = "|".join((EMAIL, IP6, IP, ACCOUNT, CARD, PHONE, NUMBER, PERSON))
ENTITY_OR_NAME = f"{ENTITY}|{NAME}"
# Every entity holds one of these, which are found much faster.
HINT = rf"@|\d\.?\d|[0-9A-Fa-f]:[0-9A-Fa-f:]|(?<!\p{{L}})(?:{WOMEN}|{MEN}|{PHRASES})\.? "
CAPITALS = [[c for c in map(chr, range(*block)) if c.isupper()] for block in ((65, 91), (0xC0, 0x250), (0x370, 0x400), (0x400, 0x530))]

FIRST_NAMES = {
    ("latin", "man"): ["Adam", "Anton", "Daniel", "David", "Felix", "Hugo", "Leon", "Lucas", "Martin", "Max", "Oscar", "Paul", "Robert", "Simon", "Thomas", "Victor"],
    ("latin", "woman"): ["Alice", "Anna", "Clara", "Diana", "Elena", "Emma", "Eva", "Ida", "Julia", "Laura", "Lena", "Maria", "Nina", "Nora", "Sara", "Sofia"],
    ("cyrillic", "man"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"],
    ("cyrillic", "woman"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
}
SYLLABLES = {"latin": ["ba", "den", "fal", "gor", "hol", "kem", "lin", "mar", "nor", "pel", "ros", "sten", "tal", "ver", "win", "zan"],
             "cyrillic": ["ба", "вен", "гор", "дал", "кер", "лин", "мар", "нов", "пел", "рос", "сам", "тен", "фал", "хол", "чер", "шин"]}
LETTERS = "bcdfghjklmnprstv"


def _kind(match: Column) -> Column:
    return (F.when(F.contains(match, F.lit("@")), "email").when(match.rlike(rf"^(?:{IP6})$"), "ip6")
            .when(match.rlike(rf"^(?:{ACCOUNT})$"), "account").when(match.rlike(r"^\p{L}"), "person")
            .when(match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), "ip").when(match.rlike(rf"^(?:{CARD})$"), "card").otherwise("phone"))


def _identities(match: Column, kind: Column) -> Column:
    """(identity, form) of the entities in a match. An identity has no format: it is equal for all ways to write an entity.

    The form says whether a part of a name is a given name, and of which gender.
    """
    parts = F.regexp_extract_all(match, F.lit(PART), F.lit(0))
    given = F.size(parts) - F.size(F.regexp_extract_all(F.substring_index(match, " ", -1), F.lit(PART), F.lit(0)))
    gender = F.when(match.rlike(rf"^(?:{WOMEN})(?!\p{{L}})"), "given, woman").otherwise("given, man")
    names = F.transform(parts, lambda part, i: F.struct(F.lower(part).alias("identity"), F.when(i < given, gender).otherwise("surname").alias("form")))
    other = F.when(kind.isin("email", "ip", "ip6"), F.lower(match)).when(kind == "account", F.replace(match, F.lit(" "), F.lit(""))).otherwise(F.regexp_replace(match, r"[^\d+]", ""))
    return F.when(kind == "person", names).otherwise(F.array(F.struct(other.alias("identity"), F.lit("").alias("form"))))


def _nibble(digest: Column, at: int) -> Column:
    return F.conv(F.substring(digest, at, 1), 16, 10).cast("int")


def _surname(digest: Column, script: str, turn: Column) -> Column:
    parts = F.array(*map(F.lit, SYLLABLES[script]))
    drawn = [F.get(parts, _nibble(digest, 10 + k)) for k in range(12)]
    return F.concat(*drawn[:3], *(F.when(turn > k, drawn[3 + k]).otherwise("") for k in range(9)))


def _name(identity: Column, form: Column, digest: Column, turn: Column) -> Column:
    """A name for a part of a name; later draws make up given names too, as there are few in the lists."""
    def given(script: str, gender: str) -> Column:
        names = FIRST_NAMES[script, gender]
        listed = F.lower(F.get(F.array(*map(F.lit, names)), _nibble(digest, 1) % len(names)))
        ending = {"latin": "a", "cyrillic": "а"}[script] if gender == "woman" else ""
        return F.when(turn < 2, listed).otherwise(F.concat(_surname(digest, script, turn), F.lit(ending)))

    def of(script: str) -> Column:
        return (F.when(form == "given, man", given(script, "man")).when(form == "given, woman", given(script, "woman"))
                .otherwise(_surname(digest, script, turn)))

    return F.when(identity.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even if ``use`` needs it for every character of a text."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _redrawn(text: Column, digest: Column) -> Column:
    """``text`` with other letters and digits in the same places; what goes beyond the digest repeats it."""
    pool = F.struct(F.translate(digest, "0123456789abcdef", LETTERS).alias("letters"), F.translate(digest, "abcdef", "246813").alias("digits"))
    place = lambda i: i % 64 + 1
    return _once(pool, lambda p: F.array_join(F.transform(
        F.split(text, ""), lambda c, i: F.when(c.rlike("^[0-9]$"), F.substr(p["digits"], place(i), F.lit(1)))
        .when(c.rlike("^[a-z]$"), F.substr(p["letters"], place(i), F.lit(1))).otherwise(c)), ""))


def _surrogate(kind: Column, identity: Column, form: Column, turn: Column, key: str) -> Column:
    """The identity of the surrogate that an entity gets in its ``turn``-th draw."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, identity, turn.cast("string")), 256)
    domain = F.substring_index(identity, "@", -1)
    host, top = F.regexp_extract(domain, r"^(.*)\.[^.]*$", 1), F.substring_index(domain, ".", -1)
    longer = F.when(turn > 0, F.translate(F.substring(digest, 50, 4), "0123456789abcdef", LETTERS)).otherwise("")
    email = F.concat(_redrawn(F.substring_index(identity, "@", 1), digest), longer, F.lit("@"),
                     _redrawn(host, F.sha2(F.concat_ws("\n", F.lit(key), host), 256)), F.lit("."), top)
    octets = [F.conv(F.substring(digest, 1 + 2 * k, 2), 16, 10).cast("int") for k in range(4)]
    ip6 = F.concat_ws(":", *(F.substring(digest, 1 + 4 * k, 4) for k in range(8)))
    ip = F.when(turn > 4, ip6).otherwise(F.concat_ws(".", (octets[0] % 223 + 1).cast("string"), *(o.cast("string") for o in octets[1:])))
    country = F.regexp_extract(identity, r"^(?:\+(?:[17]|\d\d))?", 0)
    # The third draw has one more digit, the fourth two more and so on.
    more = F.substr(F.translate(F.sha2(digest, 256), "abcdef", "246813"), F.lit(1), F.greatest(turn - 1, F.lit(0)))
    number = F.concat(country, _redrawn(F.substr(identity, F.length(country) + 1), digest), more)
    account = F.concat(F.substring(identity, 1, 2), F.upper(_redrawn(F.lower(F.substr(identity, F.lit(3))), digest)), more)
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "ip6", ip6).when(kind == "account", account).when(kind == "person", _name(identity, form, digest, turn)).otherwise(number))


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (kind, identity, form) with a surrogate that no other entity of the kind has or is."""
    def drawn(df: DataFrame) -> DataFrame:
        return df.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), F.col("form"), F.col("turn"), key))

    known = entities.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
    now = staged(drawn(entities.withColumn("turn", F.lit(0))), "surrogates")
    while True:
        first = now.groupBy("kind", "surrogate").agg(F.min(F.struct("turn", "identity")).alias("first"))
        judged = (now.join(first, ["kind", "surrogate"]).join(known, ["kind", "surrogate"], "left")
                  .withColumn("again", F.col("real").isNotNull() | (F.col("first.identity") != F.col("identity"))))
        judged = staged(judged.select("kind", "identity", "form", "turn", "surrogate", "again"), "surrogates")
        if judged.where("again").isEmpty():
            return judged.select("kind", "identity", "surrogate")
        again = drawn(judged.where("again").select("kind", "identity", "form", (F.col("turn") + 1).alias("turn")))
        now = staged(judged.where("NOT again").drop("again").unionByName(again), "surrogates")


def _written(match: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the format of ``match``."""
    def in_places(pattern: str) -> Column:
        """The surrogate's characters in the places of ``match`` that hold such characters; those beyond follow."""
        kept = F.regexp_replace(surrogate, f"[^{pattern}]", "")
        nth = lambda i: F.length(F.regexp_replace(F.substr(match, F.lit(1), i + 1), f"[^{pattern}]", ""))
        rest = F.length(F.regexp_replace(match, f"[^{pattern}]", "")) + 1
        return _once(kept, lambda value: F.concat(F.array_join(F.transform(
            F.split(match, ""), lambda c, i: F.when(c.rlike(f"^[{pattern}]$"), F.substr(value, nth(i), F.lit(1))).otherwise(c)), ""), F.substr(value, rest)))

    address = F.when(match == F.upper(match), F.upper(surrogate)).otherwise(surrogate)
    return (F.when(kind == "person", F.initcap(surrogate)).when(kind.isin("email", "ip", "ip6"), address)
            .when(kind == "account", in_places("A-Z0-9")).otherwise(in_places("0-9")))


def _renamed(name: Column, new: Column, key: str) -> Column:
    """A name with its known parts replaced by ``new``, and then its initials by others; one without a known part stays."""
    turn = int(hashlib.sha256(key.encode()).hexdigest(), 16) % 25 + 1
    initials, others = ("".join(c for block in CAPITALS for c in block[k:] + block[:k]) for k in (0, turn))
    parts = F.regexp_extract_all(name, F.lit(PART), F.lit(0))

    def renamed(part: Column) -> Column:
        found = F.element_at(new, F.lower(part))
        return (F.when(part.endswith("."), F.translate(part, initials, others))
                .when((F.length(part) > 1) & (part == F.upper(part)), F.upper(found)).otherwise(found))

    pieces = F.zip_with(F.split(name, PART, -1), parts, lambda piece, part: F.concat(piece, F.coalesce(renamed(part), part, F.lit(""))))
    known = F.exists(parts, lambda part: F.map_contains_key(new, F.lower(part)))
    return F.when(known, F.array_join(pieces, "")).otherwise(name)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (text and any others) with personal data in text replaced, and n_entities.

    ``n_entities`` counts replaced places. Null texts stay null and texts
    without personal data stay as they are. Replacements are looked up by the
    text's hash, so ids may be missing or repeated. A column named n_entities is replaced.
    """
    docs = docs.drop("n_entities")
    matches = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    hinted = F.col("text").rlike(HINT)
    found = docs.where(hinted).select(F.xxhash64("text").alias("_hash"), F.explode(F.array_distinct(matches)).alias("match")).withColumn("kind", _kind(F.col("match")))
    found = staged(found.select("*", F.inline(_identities(F.col("match"), F.col("kind")))), "entities")
    surrogates = _distinct_surrogates(found.groupBy("kind", "identity").agg(F.min("form").alias("form")), key)
    person = F.col("kind") == "person"
    # Written out, so that Spark can split the join below where many texts are equal.
    replaced = staged(found.drop("form").join(surrogates, ["kind", "identity"])
                      .select("_hash", person.alias("person"), F.struct(F.when(person, F.col("identity")).otherwise(F.col("match")).alias("match"),
                                                                        _written(F.col("match"), F.col("kind"), F.col("surrogate"))).alias("pair"))
                      .groupBy("_hash").agg(F.map_from_entries(F.collect_set("pair")).alias("_new"), F.max("person").alias("_named")), "replacements")

    def replace(match: Column) -> Column:
        return F.coalesce(F.element_at("_new", match), _renamed(match, F.col("_new"), key))

    # Names without a title are looked for only in texts that also have one with a title.
    names = F.regexp_extract_all("text", F.lit(ENTITY_OR_NAME), F.lit(0))
    pieces = F.zip_with(F.split("text", ENTITY, -1), matches,
                        lambda piece, match: F.concat(piece, F.coalesce(F.element_at("_new", match), F.lit(""))))
    named = F.zip_with(F.split("text", ENTITY_OR_NAME, -1), names, lambda piece, match: F.concat(piece, F.coalesce(replace(match), F.lit(""))))
    # Only texts with personal data move to their replacements.
    personal = F.coalesce(hinted & F.col("text").rlike(ENTITY), F.lit(False))
    joined = docs.where(personal).join(replaced, F.xxhash64("text") == F.col("_hash"), "left")
    changed = F.col("_new").isNotNull()
    places = F.when(F.col("_named"), F.size(F.filter(names, lambda match: replace(match) != match))).otherwise(F.size(matches))
    text = F.array_join(F.when(F.col("_named"), named).otherwise(pieces), "")
    rewritten = (joined.withColumn("n_entities", F.when(changed, places).otherwise(0))
                 .withColumn("text", F.when(changed, text).otherwise(F.col("text"))).drop("_hash", "_new", "_named"))
    return rewritten.union(docs.where(~personal).withColumn("n_entities", F.lit(0)))


SAMPLE_KEY = "sample key, known to everybody"


def pseudonymous_documents(spark: SparkSession, root: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    Pass a secret key before publishing the result: who knows the key can test guesses against it.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return with_surrogates(docs, key).select("doc_id", "n_entities", "text")
