"""Tests that PII surrogates preserve entity type, format and identity. All personal data here is synthetic."""

import hmac
import ipaddress
import re

import pytest
import regex
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    documents,
    random_words,
    records,
    with_conflicting_columns,
)
from tillwise import SettingError, scratch
from tillwise.llm import queries, surrogates
from tillwise.llm.personal_data import GIVEN_NAMES
from tillwise.llm.surrogates import assign_surrogates, replace_personal_data
from tillwise.sources.tables import inline_table


def pseudonymize_texts(spark, texts, key="test key"):
    return [
        row.text
        for row in replace_personal_data(documents(spark, texts), key)
        .orderBy("doc_id")
        .collect()
    ]


def char_class_pattern(text):
    return regex.sub(
        r"\d", "9", regex.sub(r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", text))
    )


def test_surrogates_preserve_format_and_valid_check_digits(spark):
    texts = [
        "Jo.Doe-7+x@Mail3.example.com",
        "203.0.13.254",
        "4111 1111 1111 1111",
        "GB82 WEST 1234 5698 7654 32",
        "123-45-6789",
        "+1 (017) 555-7713",
        "+49 30 1234567",
        "почта@пример.рф",
    ]
    masked = pseudonymize_texts(spark, [f"see {text}, or ({text})." for text in texts])
    masked = [re.fullmatch(r"see (.+), or \(\1\)\.", text)[1] for text in masked]
    assert all(
        after != before and char_class_pattern(after) == char_class_pattern(before)
        for before, after in zip(texts, masked, strict=True)
    )
    email, ip, card, iban, _, us_phone, german_phone, cyrillic_email = masked
    assert (
        email.endswith(".com")
        and ipaddress.ip_address(ip)
        and regex.fullmatch(r"[\p{Cyrillic}@.]+", cyrillic_email)
    )
    digits = [int(digit) for digit in card.replace(" ", "")[::-1]]
    assert (
        card[0] == "4"
        and (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        )
        % 10
        == 0
    )
    assert (
        int(
            "".join(
                str(int(char, 36)) for char in (iban[4:] + iban[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )
    assert us_phone.startswith("+1 ") and german_phone.startswith("+49 ")


def test_surrogates_are_consistent_across_formats_and_depend_on_key(spark):
    texts = [
        "+1 (212) 555-0147",
        "212.555.0147",
        "+12125550147",
        "4111111111111111",
        "4111-1111-1111-1111",
    ]
    texts += ["ann@example.org", "ANN@EXAMPLE.ORG", "Dr. Jane Roe"]
    masked = [
        re.sub(r"\W", "", text.lower()) for text in pseudonymize_texts(spark, texts)
    ]
    assert (
        masked[0] == "1" + masked[1] == masked[2]
        and masked[3] == masked[4]
        and masked[5] == masked[6]
    )
    assert [
        re.sub(r"\W", "", text.lower())
        for text in pseudonymize_texts(spark, texts[::-1])
    ] == masked[::-1]
    assert not {
        re.sub(r"\W", "", text.lower())
        for text in pseudonymize_texts(spark, texts, "another key")
    } & set(masked)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quillfeather met John Quillfeather. Ms. Quillfeather left, but MARY stayed.",
        "Mary had a lamb.",
    ]
    english, given_name_only, russian, greek = pseudonymize_texts(
        spark, [*texts, "Ольга Петрова и Иван Петров", "Νίκος Παπαδόπουλος"]
    )
    match = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Ms\. \2 left, but (\w+) stayed\.", english
    )
    female_name, surname, male_name, uppercase_name = match.groups()
    assert (
        female_name in set(GIVEN_NAMES["Latin", "female"]) - {"Mary"}
        and uppercase_name == female_name.upper()
    )
    assert (
        male_name in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
        and surname != "Quillfeather"
        and surname.istitle()
    )
    assert given_name_only == texts[1]
    ru_female_name, ru_female_surname, _, ru_male_name, ru_male_surname = (
        russian.split()
    )
    assert (
        ru_female_name in GIVEN_NAMES["Cyrillic", "female"]
        and ru_male_name in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert (
        regex.fullmatch(
            r"(\p{Cyrillic}{4})ова \1ов", f"{ru_female_surname} {ru_male_surname}"
        )
        and "Петров" not in russian
    )
    assert greek.split()[0] in GIVEN_NAMES["Greek", "male"] and regex.fullmatch(
        r"\p{Greek}+ \p{Greek}{10}ος", greek
    )


def test_detects_name_after_title_without_name_list(spark):
    result_df = replace_personal_data(
        documents(spark, ["Mrs. Zelda Quill met John Roe."]), "test key", names={}
    )
    assert re.fullmatch(
        r"Mrs\. (?!Zelda)[A-Z][a-z]{3}a (?!Quill)[A-Z][a-z]{4} met John Roe\.",
        result_df.first().text,
    )


def test_detects_unlisted_name_after_introduction_phrase(spark):
    texts = [
        "My name is Zelda Quill. Call me Zelda.",
        "Hallo, ich heiße Wendelin.",
        "my name is not known",
    ]
    english, german, without_name = pseudonymize_texts(spark, texts)
    assert re.fullmatch(
        r"My name is (?!Zelda)([A-Z][a-z]{3}a) (?!Quill)[A-Z][a-z]{4}\. Call me \1\.",
        english,
    )
    assert (
        re.fullmatch(r"Hallo, ich heiße (?!Wendelin)[A-Z][a-z]{7}\.", german)
        and without_name == texts[2]
    )


def test_distinct_names_in_long_document_get_distinct_surrogates(spark):
    surnames = [word.title() for word in random_words(2, 30_000)] + [
        "Qu",
        "Qui",
        "Quil",
        "Quill",
        "Quills",
        "İlkerson",
    ]
    (masked,) = pseudonymize_texts(
        spark,
        [" ".join(f"Dr. {name} is {name.upper()};" for name in surnames) + " Quilt Q"],
    )
    matches = re.findall(r"Dr\. (\w+) is (\w+);", masked)
    pairs = {
        (before, after) for before, (after, _) in zip(surnames, matches, strict=True)
    }
    assert all(
        name.upper() == uppercase_name for name, uppercase_name in matches
    ) and masked.endswith("; Quilt Q")
    assert (
        len(pairs)
        == len(set(surnames))
        == len({after for _, after in pairs} - set(surnames))
    )


def test_equivalent_ipv6_notations_share_a_surrogate_and_preserve_format(spark):
    equivalent_notations = [
        "2001:db8::a0:7",
        "2001:DB8:0:0:0:0:A0:7",
        "2001:0db8:0000:0000:0000:0000:00a0:0007",
    ]
    texts = [
        *equivalent_notations,
        "2001:db8:a0::7",
        "2001:db8:5::",
        "fdab::ab:cd",
        "fe80::1ff:fe23:4567:890a",
    ]
    masked = [
        re.fullmatch(r"at \[(.+)]\.", text)[1]
        for text in pseudonymize_texts(spark, [f"at [{text}]." for text in texts])
    ]
    assert [re.sub(r"\w", "x", text) for text in masked] == [
        re.sub(r"\w", "x", text) for text in texts
    ]
    addresses = list(map(ipaddress.IPv6Address, masked))
    assert (
        len(set(addresses[:3])) == 1
        and len({*addresses, *map(ipaddress.IPv6Address, texts)}) == 10
    )
    assert masked[1] == masked[1].upper() and addresses[-1].is_link_local


def test_mac_address_surrogates_preserve_separators_and_case(spark):
    with_colons, with_dashes, letters_only = pseudonymize_texts(
        spark, ["MAC:00:00:5e:00:53:af", "00-00-5E-00-53-AF", "aa:bb:cc:dd:ee:ff"]
    )
    assert (
        with_colons == "MAC:" + with_dashes.lower().replace("-", ":")
        and with_dashes == with_dashes.upper() != "00-00-5E-00-53-AF"
    )
    assert re.fullmatch(r"(?!aa:bb:cc)[\da-f]{2}(:[\da-f]{2}){5}", letters_only)


def test_replaces_street_name_and_number_and_preserves_address_format(spark):
    expected_patterns = {
        "417B Old Quillmoor Road": r"[1-9]\d\d[A-Z] \w{3} (?!Quillmoor)\w{9} Road",
        "Zwirbelstraße 12": r"(?!Zwirbel)\w{7}straße [1-9]\d",
        "8, rue de la Plumette": r"[1-9], rue de la (?!Plumette)\w{8}",
        "Calle del Zorzalito, 305": r"Calle del (?!Zorzalito)\w{9}, [1-9]\d\d",
    }
    masked = pseudonymize_texts(
        spark, [f"to {text} or ({text})." for text in expected_patterns]
    )
    for (before, pattern), after in zip(expected_patterns.items(), masked, strict=True):
        assert char_class_pattern(
            re.fullmatch(rf"to ({pattern}) or \(\1\)\.", after)[1]
        ) == char_class_pattern(before)


def test_address_lookalikes_are_unchanged(spark):
    texts = [
        "2024:01:15 10:30:00",
        "rows[2000::2]",
        "face::add",
        "2001:0:0::",
        "2001::1::2",
        "24-01-15-10-30-00",
    ]
    texts += [
        "aa:bb:cc:dd:ee:ff:00:11",
        "12 Angry Streets",
        "Wall Street fell 3 points",
        "er war weg 3 Tage lang",
    ]
    texts.append(":".join(["2a4f"] * 16))
    assert pseudonymize_texts(spark, texts) == texts


def test_card_with_invalid_check_digit_gets_distinct_surrogate(spark):
    cards = ["4111111111111111", "4111111111111112"]
    assert len({*cards, *pseudonymize_texts(spark, cards)}) == 4


def test_surrogates_do_not_collide_in_small_value_spaces(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "PATIENCE", 1)
    entities = [
        ("ip", f"1.{number // 100}.{number // 10 % 10}.{number % 10}")
        for number in range(1000)
    ]
    entities += [
        ("name", consonant + vowel)
        for consonant in "bcdfghjklmnprstvwz"
        for vowel in "aeiou"
    ]
    entities += [("ipv6", f"fe80:0:0:0:0:0:0:{number:x}") for number in range(1, 16)]
    entities += [
        ("street", f"{number} {vowel}weg road")
        for number in range(1, 10)
        for vowel in "aeiou"
    ]
    assignments = assign_surrogates(
        inline_table(spark, "kind string, entity string", entities), "test key"
    ).collect()
    assert sorted((row.kind, row.entity) for row in assignments) == sorted(entities)
    assert len(
        {(row.kind, row.surrogate) for row in assignments} - set(entities)
    ) == len(entities)


def test_preserves_non_pii_text_and_other_columns(spark, monkeypatch, set_conf):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    non_pii_texts = [
        None,
        "",
        "version 1.2.3.4.5 of 2024-01-15",
        "999.1.1.1",
        "1700000000001",
        "New York",
        "a @ b $1 \\",
    ]
    long_text = " ".join(random_words(1, 200_000))
    rows = [
        *enumerate(non_pii_texts),
        *[(None, f"{long_text} 1700000000001 a@example.com")] * 2,
    ]
    docs_df = with_conflicting_columns(inline_table(spark, DOCS_SCHEMA, rows))
    result_df = replace_personal_data(docs_df, "test key", count_col="n")
    assert_same_rows(
        result_df.where("n = 0").drop("n"),
        collect_rows(docs_df.where("doc_id IS NOT NULL")),
    )
    first, second = (row.text for row in result_df.where("n = 1").collect())
    assert first == second and re.fullmatch(
        r" 1700000000001 \w@(?!example)\w{7}\.com", first.removeprefix(long_text)
    )
    assert pseudonymize_texts(spark, []) == []


@pytest.mark.parametrize("key", ["k", "long" * 30])
def test_hmac_matches_standard_library(spark, key):
    digest = spark.range(1).select(surrogates._hmac(key, lit("é"))).first()[0]
    assert digest == hmac.digest(key.encode(), "é".encode(), "sha256")


def test_rejects_empty_key(spark):
    with pytest.raises(SettingError):
        replace_personal_data(documents(spark, []), "")


def test_warns_only_for_default_public_key(spark, set_conf, caplog):
    assert (
        queries.get_surrogate_key(spark) == queries.PUBLIC_KEY
        and queries.KEY_SETTING in caplog.text
    )
    set_conf(queries.KEY_SETTING, "test key")
    assert queries.get_surrogate_key(spark) == "test key" and len(caplog.records) == 1


def test_pii_surrogates_query_replaces_all_pii_without_python_udfs(spark, medium_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    result_df = queries.pii_surrogates(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    masked = collect_by_id(result_df, "text")
    docs = records(medium_dir, "documents")
    pairs = set()
    for doc in docs:
        assert pii_pattern.split(masked[doc["doc_id"]]) == pii_pattern.split(
            doc["text"]
        )
        pairs |= set(
            zip(
                pii_pattern.findall(doc["text"]),
                pii_pattern.findall(masked[doc["doc_id"]]),
                strict=True,
            )
        )
    before, after = map(set, zip(*pairs, strict=True))
    assert len(before) == len(after) == len(pairs) and not before & after
