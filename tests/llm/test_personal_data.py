"""Bank account numbers in context. All numbers here are public examples or made up for the tests."""

from circlegraph.llm import personal_data

SPANISH, GERMAN = "ES91 2100 0418 4502 0005 1332", "DE89370400440532013000"


def test_every_account_number_with_a_right_checksum_is_kept(spark):
    texts = [f"IBANs: {GERMAN}, {SPANISH}", f"{SPANISH} BIC: CAIXESBB", f"pay to {GERMAN} soon", f"{GERMAN} is my account",
             f"{GERMAN[:-1]}1 bank account", "NO93 8601 1117 947 and XX" ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s for s in r["found"] if s["kind"] == "iban"] for r in personal_data.find_personal_data(docs).collect()}
    spans = [[texts[i][s["start"]:s["end"]] for s in found[i]] for i in range(len(texts))]
    assert spans == [[GERMAN, SPANISH], [SPANISH], [GERMAN], [GERMAN], [], ["NO93 8601 1117 947"]]
    scores = [[round(s["score"], 1) for s in found[i]] for i in range(4)]
    assert scores == [[0.7, 0.7], [0.5], [0.5], [0.7]]
