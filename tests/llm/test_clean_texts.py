"""Personal data is told apart from other numbers.  All persons, addresses and numbers are made up for the tests."""

from __future__ import annotations

import pytest

from battlelake.llm.surrogates import replace_personal_data


def test_other_numbers_stay(spark):
    texts = ["visitors 2019 2020 2021", "120 340 560", "years 2019 2020 2021 2022", "ISBN 978-3-16-148410-0", "at 1700000000000 ms", "order 4111 1111 1111 1112", "1.234.567.890 km"]
    rows = replace_personal_data(spark.createDataFrame([(text,) for text in texts], "text string"), "secret").collect()
    assert sorted(row.text for row in rows) == sorted(texts) and not any(row.n_replaced for row in rows)


def test_numbers_of_many_forms_are_found(spark):
    texts = ["+49 30 1234567", "06 12 34 56 78", "call 5550199123", "+33 6 12 34 56 78", "(030) 123 4567", "555-555-0199", "4111 1111 1111 1111", "Tel.: 030 1234567"]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "k int, text string"), "secret").collect()
    for row in rows:
        digits = lambda text: "".join("9" if c.isdigit() else c for c in text)
        assert row.n_replaced == 1 and row.text != texts[row.k] and digits(row.text) == digits(texts[row.k])


def test_a_card_like_number_stays_beside_a_real_one(spark):
    row = replace_personal_data(spark.createDataFrame([("4111111111111112, 4111111111111111.",)], "text string"), "secret").first()
    assert row.text.startswith("4111111111111112, ") and "4111111111111111" not in row.text and row.n_replaced == 1


def test_a_person_keeps_one_name_whatever_the_title(spark):
    row = replace_personal_data(spark.createDataFrame([("Dr. John Smith met Mr. John Smith",)], "text string"), "secret").first()
    _, *first = row.text.split(" met ")[0].split()
    assert row.text == f"Dr. {' '.join(first)} met Mr. {' '.join(first)}" and first != ["John", "Smith"]


@pytest.mark.parametrize("letter", ["a", "a.", "1", "-a"])
def test_long_texts_without_spaces(spark, letter):
    text = letter * (1_000_000 // len(letter))
    assert replace_personal_data(spark.createDataFrame([(text,)], "text string"), "secret").first().text == text
