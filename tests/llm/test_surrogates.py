import re

from llm.surrogates import replace_personal_data

# Made-up personal data; the addresses and numbers belong to nobody.
TEXTS = [
    "Write to Jane.Doe7@mail.example.com or call +1 (017) 555-7713 now.",
    "jane.doe7@mail.example.com, +1 017 555 7713; host 97.51.17.173 and 97.51.17.174.",
    "Card 9807915762804490 = 9807-9157-6280-4490. token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\"",
    "Mr. John Smith met Mrs. Joan Smith and Herr Weiß; госпожа Анна Петрова came.", "Version 1.2.3 of 2024, 12 items, no data.", None, "",
    "78-12-3456 123-45-6789",
]


def test_surrogates_keep_format_identity_and_the_rest(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 0)] + [(100 + i, f"user{i}@a.example.org 10.0.0.{i % 250}", 1) for i in range(400)]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, entity int"), "k").collect()
    text = {r.doc_id: r.text for r in got}
    assert len(got) == len(rows) and text[4] == TEXTS[4] and text[5] is None and text[6] == ""
    shape = lambda t: re.sub(r"[a-zäöüß]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "9", t)))
    assert not re.search("Doe|doe7|555-7713", text[0]) and text[0].startswith("Write to ") and text[0].endswith(" now.")
    mail, phone = re.search(r"\S+@\S+", text[0])[0], re.search(r"\+.*\d", text[0])[0]
    assert shape(phone) == "+9 (999) 999-9999" and mail.endswith(".com") and text[1].startswith(f"{mail},")
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", re.search(r"\+[\d ]+", text[1])[0])
    a, b = re.findall(r"\d+\.\d+\.\d+\.\d+", text[1])
    assert a != b and "97.51.17" not in text[1]
    a, b = re.search(r"Card (\d{16}) = ([\d-]{19})\.", text[2]).groups()
    assert a == b.replace("-", "") != "9807915762804490" and re.search(r'token = "[0-9a-f]{40}"', text[2]) and "04dbebab" not in text[2]
    assert re.fullmatch(r"Mr\. \w+ (\w+) met Mrs\. \w+ \1 and Herr \w+; госпожа [А-я]+ [А-я]+ came\.", text[3]) and "Smith" not in text[3]
    assert text[7].startswith("78-12-3456 ") and "6789" not in text[7]
    mails = [text[100 + i].split()[0] for i in range(400)]
    assert len(set(mails)) == 400 and not set(mails) & {f"user{i}@a.example.org" for i in range(400)}
    assert len({text[100 + i].split()[1] for i in range(400)}) == 250


def test_more_names_than_the_first_draw_can_tell_apart(spark):
    # Made-up family names.
    names = [f"{a}{b}{c}ин" for a in ("Аб", "Ве", "Гу", "До", "Жи", "Зу") for b in "аеиоуя" for c in "бвгдз"]
    rows = [(i, f"господин {name}") for i, name in enumerate(names)]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    new = {r.text.removeprefix("господин ") for r in got}
    assert len(new) == len(names) == 180 and not new & set(names)


def test_secrets_are_replaced_in_either_case(spark):
    secret = "9233a8ec04dbebab91ab85687d33eeaaf9ac699e"  # made up
    mixed = secret[:20] + secret[20:].upper()
    rows = [(0, f"key {secret}."), (1, f"key {secret.upper()}."), (2, f"key {mixed}.")]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    lower, upper, both = (r.text for r in sorted(got, key=lambda r: r.doc_id))
    assert re.fullmatch(r"key [0-9a-f]{40}\.", lower) and secret not in lower
    assert re.fullmatch(r"key [0-9A-F]{40}\.", upper) and upper[4:] == lower[4:].upper()
    assert both.lower() == lower and both not in (lower, upper)


def replaced(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, new string"), "k").collect()
    assert all(r.new == "x" for r in got)
    return [r.text for r in sorted(got)]


def test_numbers_that_fill_their_format_stay_distinct(spark):
    texts = [f"+{n}" for n in range(100, 200)] + [f"{n:03}-55-1234" for n in range(300)]  # made up
    got = replaced(spark, texts)
    assert len(set(got)) == len(texts) and all(a != b and re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) for a, b in zip(got, texts))
    assert all(t.startswith("+1") for t in got[:100])


def test_names_in_many_forms_and_later_mentions(spark):
    # Made-up people.
    texts = ["Mr O'Brien came. O'Brien's dog and BRIEN stayed.", "MR. SMITH met Dr. Alice Jones; Smith left, Jones didn't.", "Mr Jean-Luc Picard, Mr J. R. Picard and Mr Picard.",
             "Mr Smith and Mr John Smith.", "Mrs Smith. Smithson, Blacksmith, smith.", "Smith without a title."]
    got = replaced(spark, texts)
    brien = re.fullmatch(r"Mr (\w+) came\. (\w+)'s dog and BRIEN stayed\.", got[0])
    assert brien and brien[1] == brien[2] != "O'Brien"
    smith = re.fullmatch(r"MR\. ([A-Z]+) met Dr\. ([\w-]+) (\w+); (\w+) left, (\w+) didn't\.", got[1])
    assert smith and smith[1] == smith[4].upper() and smith[3] == smith[5] != "Jones" and smith[2] != "Alice"
    picard = re.fullmatch(r"Mr [\w-]+ (\w+), Mr [A-Z]\. [A-Z]\. (\w+) and Mr (\w+)\.", got[2])
    assert picard and picard[1] == picard[2] == picard[3] != "Picard" and "Jean" not in got[2]
    assert re.fullmatch(rf"Mr {smith[4]} and Mr [\w-]+ {smith[4]}\.", got[3])
    assert got[4] == f"Mrs {smith[4]}. Smithson, Blacksmith, smith." and got[5] == texts[5]


def test_long_texts_without_breaks(spark):
    texts = ["a" * 1_000_000, "xy1" * 300_000, "a." * 300_000, "x@y" + ".z" * 100_000, "Mr A" + "-b" * 100_000, "key " + "0123456789abcdef" * 20 + "."]  # made up
    got = replaced(spark, texts)
    assert got[:3] == texts[:3] and "0123456789abcdef" not in got[5] and len(got[5]) == len(texts[5])


def test_more_short_addresses_than_their_format_can_tell_apart(spark):
    texts = [f"{a}@{b}.org" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]  # made up
    got = replaced(spark, texts)
    assert len(set(got)) == len(texts) and not set(got) & set(texts)
