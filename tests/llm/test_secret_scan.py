"""Secrets without quotes. All passwords and addresses here are made up for the tests."""

import time

import pytest

from circlegraph.llm import secret_scan

SECRETS = {
    "password: Tr0ub4dor&3x": "Tr0ub4dor&3x",
    "postgres://app:s3cr3t@db": "s3cr3t",
    "DB_PASSWORD=Sup3rS3cretPw": "Sup3rS3cretPw",
    "set DATABASE_URL=postgres://app:Gr33nhouse!7@db now": "Gr33nhouse!7",
    "AWS_SECRET_ACCESS_KEY=h7Gk2LmQ9xRt4VbN8wYc3ZpD5sFj6AeU1oTi0XqB": "h7Gk2LmQ9xRt4VbN8wYc3ZpD5sFj6AeU1oTi0XqB",
}
HARMLESS = ["note: the report", "at 12:30 we met", "status=open", "password: required", "see http://host:8080/page", "max_tokens=4096"]


def test_secrets_without_quotes_are_masked(spark):
    forest = secret_scan.fit_forest(secret_scan.example_findings(spark))
    docs = spark.createDataFrame(list(enumerate([*SECRETS, *HARMLESS])), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, forest).collect()}
    expected = [*(t.replace(s, secret_scan.MASK) for t, s in SECRETS.items()), *HARMLESS]
    assert [masked[i] for i in range(len(expected))] == expected


@pytest.mark.parametrize("part", [":", "=", "://a:", ":a", "=.", ": ", "a=", "://a:b", ":a.", "=>"])
def test_candidates_take_linear_time(part):
    began = time.process_time()
    for _ in secret_scan.CANDIDATE.finditer(part * 100_000):
        pass
    assert time.process_time() - began < 5


def test_short_quoted_tagged_and_option_values(spark):
    # All names and passwords are made up for the test.
    secret = {'{"password": "hunter2!"}': "hunter2!", "password = 'abc123'": "abc123", "mysql -u root -pS3cretPass9": "S3cretPass9",
              "<password>Tr0ub4dor3</password>": "Tr0ub4dor3"}
    harmless = ['author="Dostoyevsky1866"', "<title>Report2020</title>", "find . -print0", 'password = "required"', '"key": "value"']
    docs = spark.createDataFrame(list(enumerate([*secret, *harmless])), "doc_id long, text string")
    forest = secret_scan.fit_forest(secret_scan.example_findings(spark))
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, forest).collect()}
    assert [masked[i] for i in range(len(masked))] == [*(t.replace(s, "[secret]") for t, s in secret.items()), *harmless]
