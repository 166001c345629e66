import datetime
import re

from cityflow.llm.pseudonyms import pseudonymize

# All values are made up for the test.
TEXT = ("Mail jo.é34@mail7.example.com or JO@example.org, card 4111111111111111 or 4111-1111-1111-1111, not 4111111111111112; "
        "call +1 (017) 555-7713 from 97.51.17.173, born 1980-02-29 and 31/12/1999, not 2021-13-45. Version 2.0, 1234 items, "
        "token = \"2abc3ff2ca8fb1e4c565a0eb63815530a948bdde\"!")


def luhn(number):
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(re.sub(r"\D", "", number)[::-1])]
    return sum(d - 9 * (d > 9) for d in digits) % 10


def test_values_keep_their_format(spark):
    got = pseudonymize(spark.createDataFrame([(1, TEXT)], "doc_id long, text string"), "key").first()
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "9", t)))
    address = r"(?<=from )[\d.]+"
    assert shape(re.sub(address, "", got.text)) == shape(re.sub(address, "", TEXT))
    assert got.n_replaced == 9
    for gone in ("34@mail7", "JO@", "4111111111111111", "4111-1111", "555-7713", "97.51.17.173", "1980-02-29", "31/12/1999", "2abc3ff2"):
        assert gone not in got.text
    for stays in ("4111111111111112", "2021-13-45", "Version 2.0, 1234 items", ".com or", "+1 ("):
        assert stays in got.text
    card, grouped = re.search(r"card (\d+) or ([\d-]+),", got.text).groups()
    assert luhn(card) == luhn(grouped) == 0
    assert all(int(x) < 256 for x in re.search(address, got.text)[0].rstrip(",").split("."))
    born = re.search(r"born (\S+) and (\S+),", got.text)
    datetime.date.fromisoformat(born[1])
    datetime.datetime.strptime(born[2], "%d/%m/%Y")
    assert re.search(r'"([0-9a-f]{40})"', got.text)


def test_pseudonyms_link_equal_values_and_no_others(spark):
    values = [f"10.0.{i // 256}.{i % 256}" for i in range(1000)] + [str(datetime.date(1900, 1, 1) + datetime.timedelta(i)) for i in range(1500)]
    docs = spark.createDataFrame([(i, f"{v} and {v}") for i, v in enumerate(values)], "doc_id long, text string")
    got = [r.text.split(" and ") for r in pseudonymize(docs, "key").collect()]
    assert all(a == b for a, b in got) and len({a for a, _ in got}) == len(values)
    other = {r.text.split(" and ")[0] for r in pseudonymize(docs, "other key").collect()}
    assert len(other & {a for a, _ in got}) < 200


def test_separators_do_not_part_equal_numbers(spark):
    ways = ["4111111111111111", "4111-1111-1111-1111", "4111 1111 1111 1111", "(017) 555-7713", "017-555-7713", "+1 017 555 7713", "+1 (017) 555-7713"]
    docs = spark.createDataFrame([(i, f"<{w}>") for i, w in enumerate([*ways, "ab12" * 100])], "doc_id long, text string")
    got = [r.text for r in pseudonymize(docs, "key").orderBy("doc").collect()]
    digits = [re.sub(r"\D", "", re.sub(r"\+1", "", t)) for t in got]
    assert len(set(digits[:3])) == len(set(digits[3:7])) == 1 and digits[0] != "4111111111111111" and digits[3] != "0175557713"
    assert [re.sub(r"\d", "", t) for t in got[:7]] == [re.sub(r"\d", "", f"<{w}>") for w in ways]
    assert re.fullmatch("<[0-9a-f]{400}>", got[7]) and got[7] != "<" + "ab12" * 100 + ">"


def test_odd_rows(spark):
    rows = [(1, None), (None, ""), (2, "no data here"), (2, "no data here"), (3, "@"), (4, "5" * 5000), (5, "a" * 100000 + "@")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, found string")
    got = sorted(((r.doc, r.text, r.n_replaced) for r in pseudonymize(docs, "k").collect()), key=str)
    assert got == sorted(((*r, 0) for r in rows), key=str)
    assert pseudonymize(docs.limit(0), "k").count() == 0
