"""Personal data exchanged for surrogates that look alike and stay distinct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import written
from meterflow.llm.spans import matches, replaced

TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Señor|Señora|Sr|Sra|Господин|Госпожа"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "address": r"(?<![\p{L}\p{N}.])(?:25[0-5]|2[0-4]\d|[01]?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|[01]?\d?\d)){3}(?![\p{L}\p{N}]|\.\d)",
    "card": r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])",
    # In groups, without separators, or in pairs; not an amount in groups of three digits.
    "phone": r"(?<![\p{L}\p{N}])(?<!\d[ .])(?![1-9]\d(?:[ .]\d{3}){2}(?!\d)|[1-9]\d\d[ .]\d{3}[ .]000(?!\d))(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}"
    r"|\+\d{1,3}[ .-]?\d{6,12}|0[1-9]\d{8,9}|(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d|0\d)(?:[ .-]\d{2}){4})(?![\p{L}\p{N}]|\.\d)",
}
NUMBERS = "|".join(PATTERNS.values())
# A word of a name, and up to five of them after one title or several; initials and particles may stand between.
NAME = rf"(?<!\p{{L}})(?!(?:{TITLES})(?!\p{{L}}))\p{{Lu}}(?:['’]\p{{Lu}})?[\p{{L}}\p{{M}}]+"
BETWEEN = r"\p{Lu}\.?|v[ao]n der|van den?|de la|v[ao]n|de|del|di|da|dos|du|ter|ten|bin|ibn"
TITLED = rf"(?<!\p{{L}})(?:(?:{TITLES})(?:\.\s{{0,2}}|\s{{1,2}}))+((?:(?:{NAME}|{BETWEEN})[ \u00A0-]){{0,4}}{NAME})"
# Characters change within their row: digits, and vowels and consonants by script.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àâäáãéèêëíìîïóòôöõúùûü",
    "çñß",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщьъ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)


def entity_key(kind: Column, value: Column) -> Column:
    """What all ways of writing one entity share: its letters in lower case, and its digits; an address's numbers have three each."""
    numbers = F.transform(F.split(value, r"\."), lambda number: F.lpad(number, 3, "0"))
    return F.when(kind == "address", F.array_join(numbers, "")).otherwise(F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")))


def personal_data(text: Column) -> Column:
    """A pattern for all personal data in a text: numbers and the like, and its names wherever they stand.

    Names are known by a title, which they need only once in a text.  They are
    also found in capitals and before a genitive or plural s.
    """
    titled = F.regexp_extract_all(text, F.lit(TITLED), F.lit(1))
    words = F.flatten(F.transform(titled, lambda name: F.regexp_extract_all(name, F.lit(NAME), F.lit(0))))
    # In falling order, a name stands before those that it begins with.
    names = F.sort_array(F.array_distinct(F.concat(words, F.transform(words, F.upper))), asc=False)
    listed = F.regexp_replace(F.array_join(names, "|"), "['’]", "['’]")
    anywhere = F.concat(F.lit(rf"{NUMBERS}|(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:"), listed, F.lit(r")(?=s?(?!\p{L}))"))
    return F.when(F.size(names) > 0, anywhere).otherwise(NUMBERS)


def entity_kind(value: Column) -> Column:
    """The first kind whose pattern the value has; a value without its context is a name."""
    kinds = [F.when(value.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*kinds, F.lit("name"))


def _check_digit(body: Column) -> Column:
    """The digit that makes a card number valid by the Luhn rule."""
    digit = lambda at: F.substr(body, at, F.lit(1)).cast("int")
    doubled = lambda at: F.when((F.length(body) - at) % 2 == 0, digit(at) * 2 - F.when(digit(at) > 4, 9).otherwise(0)).otherwise(digit(at))
    total = F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), lambda so_far, at: so_far + doubled(at))
    return ((10 - total % 10) % 10).cast("string")


def is_personal(value: Column) -> Column:
    """Whether a match is personal data: a long number is so only if the Luhn rule makes it a card's."""
    digits = F.regexp_replace(value, "[ -]", "")
    valid = F.right(digits, F.lit(1)) == _check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1))
    return F.when(value.rlike(f"^(?:{PATTERNS['card']})$"), valid).otherwise(True)


def surrogate_key(kind: Column, key: Column, attempt: Column, secret: str) -> Column:
    """Letters and digits drawn from a keyed hash of the entity, each from the row of its own character.

    Some stay, as they carry the type: a phone number's first digit, an
    e-mail's last two letters (its country) and a name's last letter, which
    often marks gender.  A card number gets a valid check digit.  From the
    eighth attempt on, surrogates grow, so that crowded short forms find room.
    """
    digests = F.concat(*[F.sha2(F.concat_ws("|", F.lit(secret), F.lit(str(i)), kind, key, attempt), 512) for i in range(4)])
    drawn = lambda at: F.conv(F.substr(digests, (at * 4) % 500 + 1, F.lit(4)), 16, 10).cast("int")

    def exchanged(at: Column) -> Column:
        one = F.substr(key, at, F.lit(1))
        rows = [F.when(F.position(one, F.lit(row)) > 0, F.substr(F.lit(row), drawn(at) % len(row) + 1, F.lit(1))) for row in ALPHABETS]
        left = F.length(key) - at
        stays = ((kind == "phone") & (at == 1)) | ((kind == "email") & (left < 2)) | ((kind == "name") & (left == 0))
        return F.when(stays, one).otherwise(F.coalesce(*rows, one))

    made = F.array_join(F.transform(F.sequence(F.lit(1), F.length(key)), exchanged), "")
    body = F.substr(made, F.lit(1), F.length(key) - 1)
    numbers = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda at: F.lpad((drawn(at) % 256).cast("string"), 3, "0"))
    more = F.substr(F.when(kind == "name", F.translate(digests, "0123456789", "ghiklmnopr")).otherwise(F.translate(digests, "abcdef", "012345")), F.lit(1), F.floor(attempt / 8).cast("int"))
    return (
        F.when(kind == "address", F.array_join(numbers, ""))
        .when(kind == "card", F.concat(body, _check_digit(body), more))
        .otherwise(F.concat(made, more))
    )


def distinct_surrogates(keys: DataFrame, secret: str) -> DataFrame:
    """(kind, key, made) for distinct entities (kind, key): no surrogate twice, and none that is an entity itself.

    All draw at once.  Of those that draw the same the smallest key keeps it;
    the others, and those that hit a real entity, draw again.
    """
    made = surrogate_key(F.col("kind"), F.col("key"), F.col("attempt"), secret)
    # Few bytes, but much work for each row: without this, one task would draw them all.
    slots = keys.sparkSession.sparkContext.defaultParallelism
    waiting = written(keys.select("kind", "key"), "entities")
    real = waiting.select("kind", F.col("key").alias("made"))
    settled = real.limit(0).select("kind", F.col("made").alias("key"), "made")
    attempt = 0
    while not waiting.isEmpty():
        drawn = waiting.repartition(slots, "key").withColumn("attempt", F.lit(attempt)).withColumn("made", made)
        taken = real.union(settled.select("kind", "made"))
        keepers = drawn.join(taken, ["kind", "made"], "left_anti").groupBy("kind", "made").agg(F.min("key").alias("key"))
        settled = written(settled.union(keepers.select("kind", "key", "made")), "surrogates")
        waiting = written(waiting.join(settled.select("kind", "key"), ["kind", "key"], "left_anti"), "waiting")
        attempt += 1
    return settled


def written_like(kind: Column, value: Column, made: Column) -> Column:
    """``made`` with the separators and capitals of ``value``."""

    def step(so_far: Column, at: Column) -> Column:
        one = F.substr(value, at, F.lit(1))
        new = F.substr(made, so_far["used"] + 1, F.lit(1))
        counts = one.rlike(r"[\p{L}\p{N}]")
        shown = F.when(~counts, one).when(one.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)
        return F.struct(F.concat(so_far["done"], shown).alias("done"), (so_far["used"] + counts.cast("int")).alias("used"))

    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("used"))
    rest = lambda done: F.concat(done["done"], F.substr(made, done["used"] + 1, F.length(made)))
    numbers = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.substr(made, i * 3 + 1, F.lit(3)).cast("int").cast("string"))
    return F.when(kind == "address", F.array_join(numbers, ".")).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step, rest)
    )


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """All documents and columns, with personal data in ``text`` exchanged, and ``n_replaced`` (int).

    E-mail addresses, network addresses, card and phone numbers, and names
    that follow a title somewhere in the text get surrogates of the same kind, script and format.  One
    entity has one surrogate in all documents, however it is written, and two
    entities never share one.  The surrogates depend on ``secret``: who lacks
    it cannot draw them again.

    Texts without personal data, and null texts, stay as they are.  An input
    column ``n_replaced`` is replaced.
    """
    found = F.coalesce(F.col("text").rlike(f"{NUMBERS}|{TITLED}"), F.lit(False))
    columns = [name for name in docs.columns if name.lower() != "n_replaced"]
    marked = written(
        docs.where(found).select(F.struct(*columns).alias("row"), "text", personal_data(F.col("text")).alias("pattern")).select(
            "row", F.filter(matches(F.col("text"), F.col("pattern")), lambda span: is_personal(span["value"])).alias("spans"), F.monotonically_increasing_id().alias("uid")
        ),
        "texts-with-personal-data",
    )
    mentions = marked.select("uid", F.posexplode("spans").alias("place", "span")).select("uid", "place", "span.value")
    values = (
        mentions.select("value").distinct().withColumn("kind", entity_kind(F.col("value"))).withColumn("key", entity_key(F.col("kind"), F.col("value")))
    )
    values = written(values, "mentions")
    surrogates = distinct_surrogates(values.select("kind", "key").distinct(), secret)
    shown = written_like(F.col("kind"), F.col("value"), F.col("made"))
    table = written(values.join(surrogates, ["kind", "key"]).select("value", shown.alias("new")), "replacements")
    of_text = mentions.join(table, "value").groupBy("uid").agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("news"))
    exchanges = F.zip_with(
        "spans", "news", lambda span, new: F.struct(span["start"].alias("start"), span["end"].alias("end"), new["new"].alias("new"))
    )
    text = replaced(F.col("row.text"), exchanges, lambda exchange: exchange["new"])
    text = F.when(F.size("spans") > 0, text).otherwise(F.col("row.text"))
    changed = marked.join(of_text, "uid", "left").select(
        *[(text if name == "text" else F.col("row").getField(name)).alias(name) for name in columns], F.size("spans").alias("n_replaced")
    )
    return docs.where(~found).select(*columns, F.lit(0).alias("n_replaced")).union(changed)
