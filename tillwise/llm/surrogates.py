"""Pseudonymize personal data (PII) with format-preserving surrogates, using only built-in Spark SQL functions.

Each surrogate is seeded by an HMAC of its entity, so it can only be reproduced with the key. It preserves the entity's
kind, script, length and format, the gender of a name, and valid check digits. All mentions of an entity get the same
surrogate, and no two entities share one: collisions are retried with a new seed.
"""

import hashlib
import hmac
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    element_at,
    format_string,
    inline_outer,
    left,
    length,
    lit,
    lower,
    map_contains_key,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from tillwise.errors import SettingError
from tillwise.llm import personal_data
from tillwise.llm.columns import text_key, unique_column_name
from tillwise.llm.personal_data import (
    GIVEN_NAMES,
    NAME,
    STREET_ARTICLES,
    STREET_WORDS,
    GivenNames,
)
from tillwise.operators.frames import evaluate_once, union_by_name
from tillwise.scratch import prepare_lookup_table, materialize_with_metrics, spool

# After this many consecutive collisions, a format is treated as saturated and the surrogate grows by one character.
PATIENCE = 6

# Maps each character class to its replacement characters. The first matching class is used.
ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[аеёиоуыэюяєії]": "аеиоу",
    "[αεηιουωά-ίό-ώ]": "αεηιο",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    r"\p{IsGreek}": "βγδκλμνπρτφ",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# Name suffixes that indicate gender. These are preserved.
GENDERED_ENDINGS = "a ová ova ska ski sky son dóttir а ая ев ева ий ин ина ов ова α ας η ης ος ου".split()

# Street types and articles. These are preserved so that the surrogate still reads as an address.
_STREET_WORDING = r"(?:{endings}|(?<![^ ])(?:{words}))(?![^ ])".format(
    endings="|".join(STREET_WORDS["de"]),
    words="|".join(itertools.chain(*STREET_WORDS.values(), STREET_ARTICLES)).lower(),
)

_HMAC_BLOCK_BYTES = 64


def replace_personal_data(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    count_col: str | None = None,
    names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Replace personal data in ``text_col`` with surrogates, optionally counting replacements in ``count_col``.

    Covers e-mail, IPv4, IPv6, MAC and street addresses; phone, card, IBAN and social security numbers; and personal
    names. A name is detected after a title, an introduction such as "my name is" or one of ``names``, and its parts
    are then replaced throughout that text. Given names in ``names`` are permuted within their script and gender.
    No other surrogate matches an entity in the corpus.

    Other columns are unchanged, as are null texts, empty texts and texts without personal data. Identical texts
    produce identical output. The key appears in the query plan, so protect Spark's event logs as you would the key.
    """
    if not key:
        raise SettingError("surrogates need a key that is not empty")
    mentions = spool(_extract_mentions(docs, text_col, names))
    entities = mentions.filter("kind IS NOT NULL").select("kind", "entity").distinct()
    mapped = mentions.join(
        prepare_lookup_table(assign_surrogates(entities, key, names)),
        ["kind", "entity"],
        "left",
    )
    formatted = personal_data.format_like_mention(
        col("surrogate"), col("mention"), col("kind")
    )
    replacement = (
        when(col("kind").isNull(), col("mention")).otherwise(formatted).alias("new")
    )
    sorted_edits = sort_array(collect_list(struct("place", replacement, "names")))
    text_edits = struct(
        sorted_edits["new"].alias("mentions"),
        sorted_edits[0]["names"].alias("names"),
        count("kind").alias("count"),
    )
    join_key_col = unique_column_name(docs, "key")
    edits_col = unique_column_name(docs, "edits")
    text_edits = mapped.groupBy(col("key").alias(join_key_col)).agg(
        text_edits.alias(edits_col)
    )
    joined = docs.join(
        prepare_lookup_table(text_edits),
        text_key(text_col) == col(join_key_col),
        "left",
    )

    text, edit = col(text_col), col(edits_col)
    rewritten = personal_data.interleave(
        split(text, personal_data.mention_pattern(edit["names"])), edit["mentions"]
    )
    columns = {text_col: when(edit.isNull(), text).otherwise(rewritten)}
    if count_col:
        columns[count_col] = coalesce(edit["count"], lit(0))
    return joined.withColumns(columns).drop(join_key_col, edits_col)


def assign_surrogates(
    entities: DataFrame, key: str, names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Add a ``surrogate`` column, unique within each kind, to distinct (``kind``, ``entity``) rows.

    When entities collide in the same attempt, the one that sorts first keeps the value and the others are retried.
    """
    kind = col("kind")
    entity = col("entity")
    surrogate = col("surrogate")
    name_map = create_map(
        *map(
            lit, itertools.chain.from_iterable(_build_name_mapping(key, names).items())
        )
    )
    name_map = name_map.cast("map<string, string>")
    mapped_name = when(kind == NAME, try_element_at(name_map, entity))
    pending, assigned = entities, []
    for attempt in itertools.count():
        reserved = union_by_name(
            [entities.withColumn("surrogate", entity), *assigned]
        ).select("kind", "surrogate")
        seed = _hmac(
            key, concat_ws(":", kind, lit(attempt), *_split_entity(kind, entity)[:2])
        )
        seeded = pending.withColumn("seed", evaluate_once(seed))
        generated = _generate_surrogate(kind, entity, col("seed"), attempt // PATIENCE)
        candidates = union_by_name(
            [
                seeded.select(
                    kind, entity, coalesce(mapped_name, generated).alias("surrogate")
                ),
                reserved,
            ]
        )
        is_first = (
            row_number().over(
                Window.partitionBy(kind, surrogate).orderBy(entity.asc_nulls_first())
            )
            == 1
        )
        is_listed = (kind == NAME) & map_contains_key(name_map, surrogate)
        candidates = candidates.withColumn(
            "is_won", mapped_name.isNotNull() | is_first & ~is_listed
        ).filter(entity.isNotNull())
        candidates, metrics = materialize_with_metrics(
            candidates, spool, lost=count_if(~col("is_won"))
        )
        assigned.append(candidates.filter("is_won").drop("is_won"))
        if not metrics["lost"]:
            return union_by_name(assigned)
        pending = candidates.filter("NOT is_won").select(kind, entity)


def _extract_mentions(docs: DataFrame, text_col: str, names: GivenNames) -> DataFrame:
    """Extract each distinct text's mentions, keyed by ``key`` and ``place``. Only the first mention has ``names``."""

    def to_mention_struct(match: Column, index: Column) -> Column:
        return struct(
            index.alias("place"),
            match.alias("mention"),
            when(index == 0, col("names")).alias("names"),
        )

    text, mention = col("text"), col("mention")
    texts = docs.select(col(text_col).alias("text"))
    texts = texts.withColumn(
        "names", evaluate_once(personal_data.extract_names(text, names))
    )
    texts = texts.filter(
        (size("names") > 0) | personal_data.may_match_pii_pattern(text)
    )
    matches = regexp_extract_all(text, personal_data.mention_pattern(col("names")), 0)
    mentions = texts.select(
        text_key(text).alias("key"), "names", matches.alias("found")
    ).distinct()
    # Spark buffers all rows exploded from one input row, so avoid repeating the names array on each of them.
    mentions = mentions.select(
        "key", inline_outer(transform("found", to_mention_struct))
    )
    mentions = mentions.filter(mention.isNotNull()).withColumn(
        "kind", personal_data.classify_mention(mention)
    )
    return mentions.withColumn(
        "entity", personal_data.normalize_mention(mention, col("kind"))
    )


def _build_name_mapping(key: str, names: GivenNames) -> dict[str, str]:
    """Map each given name to the next one of the same script and gender, in cyclic HMAC order."""
    mapping = {}
    for group in names.values():
        shuffled = sorted(
            map(str.lower, group),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(set(shuffled) - mapping.keys()) < max(len(shuffled), 2):
            raise SettingError(
                "list at least two given names for each script and gender, and none twice"
            )
        mapping |= dict(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return mapping


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 (RFC 2104) of ``message``."""
    secret = (
        key.encode()
        if len(key.encode()) <= _HMAC_BLOCK_BYTES
        else hashlib.sha256(key.encode()).digest()
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        padded = bytes(byte ^ pad for byte in secret.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        digest = unhex(sha2(concat(lit(padded), digest), 256))
    return digest


def _split_entity(kind: Column, entity: Column) -> list[Column]:
    """Split an entity into a preserved prefix, a body to replace and a preserved suffix, dropping check digits.

    The suffix is excluded from the seed, so the female and male forms of a surname get matching surrogates.
    """
    pattern = (
        when(kind == "email", r"^()(.*)(\.[^.]+)$")
        .when(kind == "card", "^(.)(.*).()$")
        .when(kind == "iban", "^(..)..(.*)()$")
        .when(kind == NAME, f"^()(.{{2,}}?)({'|'.join(GENDERED_ENDINGS)}|)$")
        .otherwise("^()(.*)()$")
    )
    return [regexp_replace(entity, pattern, lit(f"${group}")) for group in (1, 2, 3)]


def _generate_surrogate(
    kind: Column, entity: Column, seed: Column, extra_chars: int
) -> Column:
    """Generate a surrogate in the entity's format from ``seed``, lengthened by ``extra_chars`` characters."""
    prefix, body, suffix = _split_entity(kind, entity)
    body = _randomize_chars(concat(repeat(left(body, lit(1)), extra_chars), body), seed)
    luhn_digit = (10 - personal_data.luhn_sum(concat(prefix, body, lit("0")))) % 10
    iban_digits = format_string(
        "%02d", 98 - personal_data.iban_remainder(concat(prefix, lit("00"), body))
    )
    return (
        when(kind == "ip", _generate_ipv4(entity, seed, extra_chars))
        .when(kind == "ipv6", _generate_ipv6(entity, seed, extra_chars))
        .when(kind == "mac", left(lower(F.hex(seed)), length(entity)))
        .when(kind == "street", _generate_street_address(entity, seed, extra_chars))
        .when(kind == "card", concat(prefix, body, luhn_digit))
        .when(kind == "iban", concat(prefix, iban_digits, body))
        .otherwise(concat(prefix, body, suffix))
    )


def _randomize_chars(value: Column, seed: Column) -> Column:
    def replace_char(char: Column, index: Column) -> Column:
        choices = coalesce(
            *(when(char.rlike(pattern), chars) for pattern, chars in ALPHABETS.items()),
            char,
        )
        return substr(
            choices,
            (pmod(xxhash64(seed, index), length(choices)) + 1).cast("int"),
            lit(1),
        )

    return array_join(transform(split(value, ""), replace_char), "")


def _generate_ipv4(address: Column, seed: Column, range_factor: int) -> Column:
    """Randomize octets, preserving digit counts. A nonzero ``range_factor`` allows 0 to ``255 * range_factor``."""

    def replace_octet(octet: Column, index: Column) -> Column:
        lowest, highest = (
            element_at(lit(bounds), length(octet))
            for bounds in ([1, 10, 100], [9, 99, 254])
        )
        if range_factor:
            lowest, highest = 0, lit(255 * range_factor)
        return (lowest + pmod(xxhash64(seed, index), highest - lowest + 1)).cast(
            "string"
        )

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _generate_ipv6(address: Column, seed: Column, extra_digits: int) -> Column:
    """Randomize IPv6 groups, preserving digit counts. Zero groups and the first group (the scope) are unchanged."""

    def replace_group(group: Column, index: Column) -> Column:
        num_digits = lit(3 + extra_digits) if extra_digits else length(group)
        lowest = F.pow(16, num_digits - 1).cast("long")
        generated = lower(F.hex(lowest + pmod(xxhash64(seed, index), 15 * lowest)))
        return when((index == 0) | (group == "0"), group).otherwise(generated)

    return array_join(transform(split(address, ":"), replace_group), ":")


def _generate_street_address(
    address: Column, seed: Column, extra_digits: int
) -> Column:
    """Randomize the street name and number, keeping street types and articles. Numbers grow by ``extra_digits``."""
    template = regexp_replace(
        regexp_replace(address, _STREET_WORDING, "|"), r"\d+", "1" * extra_digits + "$0"
    )
    randomized = regexp_replace(_randomize_chars(template, seed), r"(?<!\d)0", "1")
    return personal_data.interleave(
        split(randomized, r"\|"), regexp_extract_all(address, lit(_STREET_WORDING), 0)
    )
