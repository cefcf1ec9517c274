"""Replacement of personal data by consistent, made-up values of the same form.

E-mail addresses, phone, card and network numbers, and full names after a title are found
by pattern, and each part of such a name wherever else its text has it. Each gets a value derived from a secret key: digits stay digits and letters
stay letters of the same case and script, so the form survives; titles stay, and with
them the gender. Equal values get equal replacements everywhere. A check over the whole
corpus finds different values that drew the same replacement, or drew a value that occurs,
and draws again for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from monsoon.llm.common import DOCUMENT_COLUMNS, settled, table

# One pattern for all kinds but names; the first letters or digits tell them apart.
PATTERN = (
    r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
    r"|\+\d{1,3} ?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}"
    r"|\b\d{3}-\d{2}-\d{4}\b"
    r"|\b\d{1,3}(?:\.\d{1,3}){3}\b"
    # Cards: 15 digits in their usual groups, 16, 17 to 19 in one run, then 15, 14 and 13.
    r"|\b3[47]\d\d[ -]?\d{6}[ -]?\d{5}\b"
    r"|\b(?:\d[ -]?){15}\d\b"
    r"|\b\d{17,19}\b"
    r"|\b(?:\d[ -]?){14}\d\b"
    r"|\b3(?:[ -]?\d){13}\b"
    r"|\b4(?:[ -]?\d){12}\b"
    # National phone numbers: area code in brackets, in groups of 3, 3 and 4, or after a zero.
    r"|\(\d{2,5}\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3}\b"
    r"|(?<![\d.-])[2-9]\d\d(?<gap>[ .-])\d{3}\k<gap>\d{4}\b(?![.-]\d)"
    r"|(?<![\d.,-])(?=0(?:[ ./-]?\d){8,11}\b)0\d{1,4}(?:[ /-]\d{5,9}|(?<space>[ .-])\d{2,4}(?:\k<space>\d{2,4})+)\b"
)
NAME = r"\p{Lu}\p{L}+(?:['’-]\p{L}{2,})*"
# Words that start a sentence or clause rather than go on with a name.
NO_NAME = r"(?!(?:The|This|That|He|She|They|We|You|It|In|On|At|And|But|Or|If|When|Der|Die|Das|Er|Sie|Und|Le|La|Les|Il|Elle|El|Los|Las|Y)\b)"
PARTICLES = r"(?:(?:von|van|der|den|zu|de|du|del|della|di|da|dos|la|le|al|bin|y) ){0,3}"
# One to four names after a title, with initials and particles between them.
TITLED = (
    r"\b(?:Mr|Mrs|Ms|Dr|Mme|Herr|Frau|Señor|Señora|Sr|Sra)\.? "
    rf"((?:\p{{Lu}}\. ?)*{PARTICLES}{NO_NAME}{NAME}(?: (?:\p{{Lu}}\. ?)*{PARTICLES}{NO_NAME}{NAME}){{0,3}})"
)
DIGITS, LATIN = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# First and last character of other scripts, and the letters that replace theirs.
SCRIPTS = [("Ͱ", "Ͽ", "αβγδεζηθικλμνξοπρστυφχψω"), ("Ѐ", "ӿ", "абвгдежзийклмнопрстуфхцчшщъыьэюя")]


def _drawn(value, attempt, key: str):
    """The replacement of ``value`` at a given attempt, drawn from a keyed digest of both.

    Without the key, nobody can find out a value by trying likely ones. Names get a letter
    longer every eight attempts: there are few of two letters.
    """
    more = F.when(value.rlike(rf"^{NAME}$"), F.floor(attempt / 8).cast("int")).otherwise(0)
    letters = F.split(F.concat(value, F.repeat(F.right(value, F.lit(1)), more)), "")
    numbers = F.regexp_count(value, F.lit(r"^\d{1,3}(\.\d{1,3}){3}$")) > 0
    inner = F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), value), 256)
    digest = F.sha2(F.concat_ws("\n", F.lit(key), inner), 256)

    def replaced(digest):
        def draw(i, size: int):
            return F.pmod(F.pmod(F.xxhash64(digest, i), F.lit(1_000_003)), F.lit(size)).cast("int")

        def letter(ch, i):
            def one_of(signs: str):
                return F.substring(F.lit(signs), draw(i, len(signs)) + 1, F.lit(1))

            out = F.when(ch.between("0", "9"), one_of(DIGITS)).when(F.lower(ch) == F.upper(ch), ch)
            for first, last, signs in SCRIPTS:
                out = out.when(ch.between(first, last), one_of(signs))
            out = out.otherwise(one_of(LATIN))
            return F.when(ch == F.lower(ch), out).otherwise(F.upper(out))

        octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (draw(i, 254) + 1).cast("string"))
        return F.when(numbers, F.array_join(octets, ".")).otherwise(F.array_join(F.transform(letters, letter), ""))

    # The one-entry array binds the digest, so that it is worked out once.
    return F.get(F.transform(F.array(digest), replaced), 0)


def replacements(values: DataFrame, key: str, max_rounds: int = 40) -> DataFrame:
    """``value`` and a distinct ``surrogate`` for each distinct ``value``, none of them a value itself."""
    drawn = values.select("value").distinct().withColumn("attempt", F.lit(0))
    real = values.select(F.col("value").alias("surrogate")).distinct().withColumn("taken", F.lit(True))
    for _ in range(max_rounds):
        now = drawn.withColumn("surrogate", _drawn(F.col("value"), F.col("attempt"), key)).join(real, "surrogate", "left")
        place = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "value"))
        now = settled(now.withColumn("again", F.col("taken").isNotNull() | (place > 1)), "surrogates")
        if now.where("again").isEmpty():
            return now.select("value", "surrogate")
        drawn = now.select("value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    raise RuntimeError(f"values still share replacements after {max_rounds} rounds")


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``.

    Null and empty texts stay as they are; all rows are kept.
    """
    full = F.regexp_extract_all("text", F.lit(TITLED), F.lit(1))
    names = F.array_distinct(F.flatten(F.transform(full, lambda n: F.regexp_extract_all(n, F.lit(NAME), F.lit(0)))))
    # Longer names first, so that a double name is not taken for its first half.
    names = F.transform(F.reverse(F.array_sort(F.transform(names, lambda n: F.struct(F.length(n), n.alias("name"))))), lambda n: n["name"])
    named = F.concat(F.lit(rf"{PATTERN}|(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:"), F.array_join("_names", "|"), F.lit(r")(?!\p{L})"))
    held = docs.where(F.col("text").rlike(f"{PATTERN}|{TITLED}")).select("text", names.alias("_names"))
    held = held.withColumn("_pattern", F.when(F.size("_names") > 0, named).otherwise(PATTERN))
    found = F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))
    held = held.select(F.xxhash64("text").alias("_of"), "_pattern", found.alias("found")).dropDuplicates(["_of"])
    held = settled(held, "personal-data")
    patterns = held.select("_of", "_pattern")
    held = held.select("_of", F.posexplode("found").alias("at", "value"))
    drawn = replacements(held, key)
    ready = held.join(drawn, "value").groupBy("_of").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda x: x.surrogate).alias("_new")
    ).join(patterns, "_of")
    gaps = F.split("text", F.col("_pattern"), -1)
    text = F.array_join(F.transform(gaps, lambda g, i: F.concat(g, F.coalesce(F.get("_new", i), F.lit("")))), "")
    return (
        docs.withColumn("_key", F.xxhash64("text")).join(ready, F.col("_key") == F.col("_of"), "left")
        .withColumn("text", F.when(F.col("_new").isNull(), F.col("text")).otherwise(text))
        .withColumn("n_replaced", F.coalesce(F.when(F.col("_new").isNotNull(), F.size("_new")), F.lit(0)))
        .drop("_key", "_of", "_new", "_pattern")
    )


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced; the key comes from ``spark.monsoon.surrogateKey``."""
    key = spark.conf.get("spark.monsoon.surrogateKey", "unset")
    return pseudonymised(table(spark, folder, "documents").select(*DOCUMENT_COLUMNS), key)
