"""Surrogates for personal data. All people, addresses and numbers here are made up for the test."""

from __future__ import annotations

import re

import pytest

from starmart.llm.surrogates import GIVEN, draw_surrogates, replace_personal_data

TEXTS = {
    1: "Write to Und.34@mail7.example.com or UND.34@MAIL7.EXAMPLE.COM, call +1 (017) 555-7713!",
    2: None,
    3: "",
    4: "Mr. John Smith met Mrs Smith and Anna Schmidt. Card 4111 1111 1111 1111, 4111111111111111 or 9807915762804490.",
    5: 'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b" from 233.254.104.120, (017) 555-7713',
    6: "Госпожа Анна Иванова. CC BY-NC 4.0, version 3.",
    7: "Nothing here, " * 50_000,
}


def luhn(digits: str) -> int:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


@pytest.fixture(scope="module")
def replaced(spark):
    rows = [(i, text, "x") for i, text in TEXTS.items()] + [(None, TEXTS[5], None), (1, TEXTS[1], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, find string")
    return replace_personal_data(documents, "test key").collect()


def test_every_row_comes_back_and_texts_without_finds_stay(replaced):
    assert len(replaced) == len(TEXTS) + 2
    for row in replaced:
        if row.doc_id in (2, 3, 7):
            assert (row.text, row.replaced) == (TEXTS[row.doc_id], 0)
    assert len({row.text for row in replaced if row.doc_id == 1}) == 1


def test_surrogates_keep_form_and_refer_to_the_same_things(replaced):
    text = {row.doc_id: row.text for row in replaced}
    mail = re.fullmatch(
        r"Write to ([a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.example) or (\S+), call \+1 (\(\d{3}\) \d{3}-\d{4})!", text[1]
    )
    assert mail[2] == mail[1].upper() and mail[3] != "(017) 555-7713"
    token = re.fullmatch(r'token = "([0-9a-f]{40})" from (\d+(?:\.\d+){3}), (.*)', text[5])
    assert token[3] == mail[3] and token[1] not in TEXTS[5] and token[2] != "233.254.104.120"
    assert text[None] == text[5]
    people = re.fullmatch(r"Mr\. (\S+) (\S+) met Mrs (\S+) and (\S+) (\S+)\. Card ([\d ]{19}), (\d{16}) or (\d{16})\.", text[4])
    assert people[2] == people[3] != people[5]
    assert set(people[1].split("-")) <= set(GIVEN["latin", "m"]) and set(people[4].split("-")) <= set(GIVEN["latin", "f"])
    assert people[6].replace(" ", "") == people[7] and luhn(people[7]) == 0 and luhn(people[8]) == luhn("9807915762804490")
    russian = re.fullmatch(r"Госпожа (\S+) ([А-Я][а-я]+)\. CC BY-NC 4\.0, version 3\.", text[6])
    assert set(russian[1].split("-")) <= set(GIVEN["cyrillic", "f"]) and russian[2] != "Иванова"


def test_no_two_values_share_a_surrogate_and_none_is_real(spark):
    # Two digits leave 100 surrogates, so 20 values clash at times.
    values = spark.createDataFrame([("phone", f"{i:02d}") for i in range(20)] * 2, "kind string, value string")
    drawn = {row.value: row.surrogate for row in draw_surrogates(values, "test key").collect()}
    assert len(drawn) == len(set(drawn.values())) == 20
    assert not set(drawn) & set(drawn.values())


def test_short_domains_do_not_run_out(spark):
    # Domains of one letter from a to f, made up for the test, are more than the six letters that could replace them.
    domains = [f"{letter}.{ending}" for letter in "abcdef" for ending in ("com", "org", "de", "c")]
    values = spark.createDataFrame([("domain", domain) for domain in domains], "kind string, value string")
    drawn = {row.value: row.surrogate for row in draw_surrogates(values, "test key").collect()}
    assert drawn.keys() == set(domains) and len(set(drawn.values())) == len(domains)
    assert all(re.fullmatch(r"[a-f]\d*\.example", surrogate) for surrogate in drawn.values())


FORMS = {
    "+49 30 1234567": r"\+49 \d\d \d{7}",
    "+49 (0)30 1234567": r"\+49 \(0\)\d\d \d{7}",
    "030 1234567": r"0\d\d \d{7}",
    "0171/5550123": r"0\d{3}/\d{7}",
    "(06221) 123456": r"\(0\d{4}\) \d{6}",
    "044 668 18 00": r"0\d\d \d{3} \d\d \d\d",
    "+33 6 12 34 56 78": r"\+33 \d( \d\d){4}",
    "06 12 34 56 78": r"0\d( \d\d){4}",
    "06.12.34.56.78": r"0\d(\.\d\d){4}",
    "3782 822463 10005": r"\d{4} \d{6} \d{5}",
    "2001:db8:85a3::8a2e:370:7334": r"2001:0db8(:[0-9a-f]{4}){6}",
    "2001:DB8:85A3:0:0:8A2E:370:7334": r"2001:0db8(:[0-9a-f]{4}){6}",
    "fe80::1": r"2001:0db8(:[0-9a-f]{4}){6}",
}
OTHERS = "01-02-2023 04:15:22, 05.12.2020, 2021-09-30 1234567 bytes, std::add, a::b, x[2000::2], 12:30:45, 0.25 1234567, ab:cd:ef:01:23:45"


def test_every_written_form_is_replaced_and_others_stay(spark):
    texts = [f"Adresse:{form}, or not." for form in FORMS] + [OTHERS]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(documents, "test key").collect()}
    new = {form: found[i].removeprefix("Adresse:").removesuffix(", or not.") for i, form in enumerate(FORMS)}
    assert found[len(FORMS)] == OTHERS
    for form, pattern in FORMS.items():
        assert new[form] != form and re.fullmatch(pattern, new[form]), (form, new[form])
    assert new["+33 6 12 34 56 78"][4:] == new["06 12 34 56 78"][1:] and luhn(re.sub(r"\D", "", new["3782 822463 10005"])) == 0
    assert new["2001:db8:85a3::8a2e:370:7334"] == new["2001:DB8:85A3:0:0:8A2E:370:7334"] != new["fe80::1"]


def test_empty_table(spark):
    assert replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "test key").collect() == []


def test_people_keep_one_surrogate_however_they_are_called(spark):
    """Made-up people, named in full once and by one name or with another title later."""
    texts = [
        "Mr. Tarek Smithson came. Later Smithson's car left, and SMITHSON said so. Tarek agreed; Smithsonian did not.",
        "My name is Wei Zhanglu. Zhanglu is a family name.",
        "Dr. Robin Haleton met us. Ms Robin Haleton left.",
        "Dear Hiring Manager, the manager of Manager Tools is here.",
        "Nobody is named here, and Smithson is a town.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r.text for r in replace_personal_data(rows, "made-up key").orderBy("doc_id").collect()]
    first = re.fullmatch(r"Mr\. (\w+) (\w+) came\. Later (\w+)'s car left, and (\w+) said so\. (\w+) agreed; Smithsonian did not\.", found[0])
    given, family, later, loud, again = first.groups()
    assert family == later and loud == family.upper() and given == again
    assert "Tarek" not in found[0] and "Smithson " not in found[0]
    second = re.fullmatch(r"My name is (\w+) (\w+)\. (\w+) is a family name\.", found[1])
    assert second[2] == second[3] != "Zhanglu" and second[1] != "Wei"
    third = re.fullmatch(r"Dr\. (\w+ \w+) met us\. Ms (\w+ \w+) left\.", found[2])
    assert third[1] == third[2] != "Robin Haleton"
    assert found[3].endswith("the manager of Manager Tools is here.")
    assert found[4] == texts[4]
