"""Spark SQL expressions for detecting personal data (PII) and normalizing mentions of the same entity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    size,
    sort_array,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

NAME = "name"

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Ingrid Isabel "
    "Jane Jennifer Julia Katharina Laura Linda Lucía Maria María Marie Mary Olivia Patricia Priya Sarah Sophie "
    "Susan".split(),
    (
        "Latin",
        "male",
    ): "Ahmed Andreas Antonio Bob Carlos Charles Daniel David François George Hans Jacques James "
    "Javier John José Juan Jürgen Klaus Luis Michael Miguel Paul Peter Pierre Rahul Richard Robert Thomas "
    "William".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mein Name ist",
    "mi nombre es",
    "my name is",
)

# Street types: English ones follow the street name, German ones are suffixes, and French and Spanish ones precede it.
STREET_WORDS = {
    "en": "Avenue Ave Boulevard Blvd Lane Road Rd Street St Terrace".split(),
    "de": "allee gasse strasse straße weg".split(),
    "fr": "allée avenue boulevard chemin impasse quai rue".split(),
    "es": "Avenida Calle Paseo".split(),
}

# Articles that may appear between a leading street type and the street name.
STREET_ARTICLES = ("de la", "de las", "de los", "de", "del", "des", "du")

_LETTERS = r"A-Za-zÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"[\dA-Fa-f]"
_CAPITALISED = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,40}+(?!\p{L})"
_HOUSE_NUMBER = r"[1-9]\d{0,4}[A-Fa-f]?"
_STREET_TYPE_PATTERNS = {
    language: f"(?:{'|'.join(words)})" for language, words in STREET_WORDS.items()
}
_STREET_NAME = (
    rf"(?:(?:{'|'.join(STREET_ARTICLES)}) )?{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}}"
)

# A match must not be preceded by a letter or digit. If several patterns match, the first takes precedence.
PII_PATTERNS = {
    "email": rf"[{_LETTERS}\d][{_LETTERS}\d._%+-]{{0,127}}+@"
    rf"(?:[{_LETTERS}\d-]{{1,63}}+\.){{1,8}}[{_LETTERS}]{{2,24}}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "ipv6": rf"(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)(?<!\b{_HEX}{{4}}:....)"
    rf"(?:::?{_HEX}{{1,4}}){{2,7}}(?:::)?+(?![:.]?\w)",
    "mac": rf"{_HEX}{{2}}(?=[:-])(?<!\b{_HEX}{{2}}[:-]..)(?:[:-]{_HEX}{{2}}){{5}}(?![:-]?\w)",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)(?!\w)",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)",
    "ssn": r"\d{3}-\d\d-\d{4}(?!\d)",
    "phone": r"(?:(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}-\d{3}-|\d{3}\.\d{3}\.)\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,10})(?!\d)",
    "street": rf"(?:{_HOUSE_NUMBER}(?: {_STREET_NAME} {_STREET_TYPE_PATTERNS['en']}|,? {_STREET_TYPE_PATTERNS['fr']} {_STREET_NAME})"
    rf"|(?=\p{{Lu}})(?:{_CAPITALISED}(?<={_STREET_TYPE_PATTERNS['de']})|{_STREET_TYPE_PATTERNS['es']} {_STREET_NAME},?) {_HOUSE_NUMBER})(?![\p{{L}}\d])",
}

# Matches an IPv6 group without its leading zeros. All-zero groups do not match.
SIGNIFICANT_DIGITS = rf"[1-9A-Fa-f]{_HEX}*"

_ANY_PII_PATTERN = rf"(?<![{_LETTERS}\d])(?:{'|'.join(PII_PATTERNS.values())})"
_COUNTRY_CODE = r"^(?:\+\d{1,3}(?=\D)|\+\d{1,3}(?=(?:\D*\d){10}$)|1(?=\D))"

# Number of leading characters in the prefix trie used to match a text's names.
_TRIE_DEPTH = 4

GivenNames = Mapping[tuple[str, str], Sequence[str]]


def extract_names(text: Column, given_names: GivenNames) -> Column:
    """Extract sorted name tokens, matching up to three capitalised words after a title, introduction or given name."""
    known_names = "|".join(
        rf"\Q{name}\E" for names in given_names.values() for name in names
    )
    word = f"{_CAPITALISED}(?:-{_CAPITALISED})?"
    prefix = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?:{known_names})(?:-{_CAPITALISED})? (?:\p{{Lu}}\. )?"
    prefixed_name = rf"(?=\p{{Lu}}\p{{Ll}}++\.?[ -]\p{{Lu}})(?<!\p{{L}})(?:{prefix}){word}(?: {word}){{0,2}}"
    introduced_name = (
        rf"(?=\p{{Lu}})(?<=(?iu:{'|'.join(INTRODUCTIONS)}) ){word}(?: {word}){{0,2}}"
    )
    matches = array_join(
        regexp_extract_all(text, lit(f"{prefixed_name}|{introduced_name}"), 0), " "
    )
    return sort_array(
        array_except(regexp_extract_all(matches, lit(_CAPITALISED), 0), lit(TITLES))
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex for all PII patterns and the sorted ``names``, including standalone and uppercase names."""
    names_pattern = concat(
        lit(r"|(?=\p{Lu})(?<!\p{L})(?iu:"),
        _build_trie_pattern(names),
        lit(r")(?!\p{L})"),
    )
    return concat(
        lit(_ANY_PII_PATTERN), when(size(names) > 0, names_pattern).otherwise("")
    )


def may_match_pii_pattern(text: Column) -> Column:
    """Return a cheap prefilter that is true for every text matching one of ``PII_PATTERNS``."""
    return text.rlike(f"[0-9@]|[:-]{_HEX}{{1,4}}[:-]")


def classify_mention(mention: Column) -> Column:
    """Return the PII kind of a ``mention_pattern`` match, or null for a false positive.

    Card numbers and IBANs need a valid checksum, but 16 digits always count as a card, since a mistyped number leaks
    nearly as much. An IPv6 address needs eight groups or one ``::``. Six dash-separated decimal numbers are treated
    as a timestamp, not a MAC address.
    """
    normalized = regexp_replace(lower(mention), "[ -]", "")
    has_all_groups = regexp_count(mention, lit("::")) == (
        _count_omitted_ipv6_groups(mention) > 0
    ).cast("int")
    is_valid = {
        "card": (length(normalized) == 16) | (luhn_sum(normalized) == 0),
        "iban": iban_remainder(normalized) == 1,
        "ipv6": has_all_groups & mention.rlike(f":0*{SIGNIFICANT_DIGITS}"),
        "mac": ~mention.contains("-") | mention.rlike("[A-Fa-f]"),
    }
    kind = lit(NAME)
    for name, pattern in reversed(PII_PATTERNS.items()):
        kind = when(
            mention.rlike(f"^(?:{pattern})$"), when(is_valid.get(name, lit(True)), name)
        ).otherwise(kind)
    return kind


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form: lowercase, numbers without separators or country code, and IPv6 expanded."""
    number = regexp_replace(
        substr(mention, length(_extract_country_code(mention, kind)) + 1), r"\W", ""
    )
    zero_groups = concat(
        lit(":"), repeat(lit("0:"), _count_omitted_ipv6_groups(mention))
    )
    expanded_ipv6 = regexp_replace(
        replace(mention, lit("::"), zero_groups), r"\b0+\B|:$", ""
    )
    # The Turkish dotted capital I would otherwise lowercase to two characters.
    words = translate(mention, "İ", "I")
    return lower(
        when(_is_numeric_kind(kind), number)
        .when(kind == "ipv6", expanded_ipv6)
        .otherwise(words)
    )


def format_like_mention(entity: Column, mention: Column, kind: Column) -> Column:
    """Format an entity with a mention's case, separators and country code. The inverse of ``normalize_mention``."""
    country_code = _extract_country_code(mention, kind)
    separators = split(substr(mention, length(country_code) + 1), r"\w")
    groups = regexp_extract_all(entity, lit(SIGNIFICANT_DIGITS), 0)
    number = when(
        _is_numeric_kind(kind),
        concat(country_code, interleave(separators, split(entity, ""))),
    )
    number = number.when(
        kind == "ipv6", interleave(split(mention, SIGNIFICANT_DIGITS), groups)
    )
    words = array_join(
        zip_with(split(entity, " "), split(mention, " "), _match_case), " "
    )
    return coalesce(
        when(mention != lower(mention), upper(number)).otherwise(number), words
    )


def interleave(first: Column, second: Column) -> Column:
    """Interleave two string arrays and concatenate the result into one string."""
    return array_join(
        zip_with(first, second, lambda left, right: concat_ws("", left, right)), ""
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = transform(
        split(reverse(digits), ""),
        lambda digit, idx: digit.try_cast("int") * (1 + idx % 2),
    )
    return (
        aggregate(
            weighted,
            lit(0),
            lambda acc, value: acc + value - 9 * (value > 9).cast("int"),
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the IBAN mod-97 checksum (1 if valid), with letters as 10-35 and the first four characters moved last."""
    rotated = split(concat(substr(iban, lit(5)), F.left(iban, lit(4))), "")
    return aggregate(
        rotated,
        lit(0),
        lambda acc, char: concat(acc, conv(char, 36, 10)).cast("int") % 97,
    )


def _build_trie_pattern(names: Column) -> Column:
    """Build a trie regex from sorted names, to avoid testing each word against every name in a long directory."""

    def build_branch(name: Column, idx: Column) -> Column:
        previous = get(names, idx - 1)
        levels = range(1, _TRIE_DEPTH + 1)
        is_new_prefix = {
            level: ~name.substr(1, level).eqNullSafe(previous.substr(1, level))
            for level in levels
        }
        group_ends = (when(is_new_prefix[level], ")") for level in levels)
        group_starts = (
            when(is_new_prefix[level], concat(name.substr(level, 1), lit("(?:")))
            for level in levels
        )
        return concat_ws(
            "", *group_ends, lit("|"), *group_starts, substr(name, lit(_TRIE_DEPTH + 1))
        )

    never_match_prefix = lit("(?!)" + "(?:" * _TRIE_DEPTH)
    return concat(
        never_match_prefix,
        array_join(transform(names, build_branch), ""),
        lit(")" * _TRIE_DEPTH),
    )


def _is_numeric_kind(kind: Column) -> Column:
    return kind.isin("mac", "iban", "card", "ssn", "phone")


def _count_omitted_ipv6_groups(address: Column) -> Column:
    return 8 - regexp_count(address, lit(f"{_HEX}+"))


def _match_case(word: Column, model: Column) -> Column:
    def match_char_case(char: Column, model_char: Column) -> Column:
        return when(model_char != lower(model_char), upper(char)).otherwise(char)

    letters = zip_with(split(word, ""), split(model, ""), match_char_case)
    return when(model == upper(model), upper(word)).otherwise(array_join(letters, ""))


def _extract_country_code(mention: Column, kind: Column) -> Column:
    return when(kind == "phone", regexp_extract(mention, _COUNTRY_CODE, 0)).otherwise(
        ""
    )
