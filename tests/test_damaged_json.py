"""Fuzz tests comparing JSON parsing with a strict reference parser. All inputs are synthetic."""

import random

from footfall import schemas
from footfall.sources import intake
from tests import brute_force, odd_dump
from tests.support import (
    NOW,
    assert_same_rows,
    create_prepared_events_df,
    frame,
    make_raw_event,
)

NUM_CASES = 3_000
NOISE_CHARS = ["", *'{}[]",:\\ \n01.e-u\0é']


def corrupt_texts(texts: list[str | None]) -> list[str]:
    """Sample the texts and insert, replace or delete up to three characters in each sample."""
    rng, corrupted = random.Random(5), []
    for text in rng.choices([text for text in texts if text], k=NUM_CASES):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(NOISE_CHARS) + text[pos + rng.randint(0, 1) :]
            )
        corrupted.append(text)
    return corrupted


def test_corrupted_body_validation_matches_reference(spark):
    bodies = corrupt_texts(
        [request["request_body"] for request in odd_dump.tables()["intake_requests"]]
    )
    requests = [
        {"request_id": i, "received_time": NOW, "request_body": body}
        for i, body in enumerate(bodies)
    ]
    validated_df = intake.validate_requests(
        frame(spark, requests, schemas.INTAKE_REQUESTS)
    )
    responses_df = intake.build_responses(validated_df).drop(
        "received_time", "refusal", "refused_body"
    )
    assert_same_rows(responses_df, map(brute_force.verdict, requests))


def test_corrupted_properties_fall_back_to_defaults(spark):
    texts = corrupt_texts(odd_dump.PROPS)
    rows = [make_raw_event(seq, props_json=text) for seq, text in enumerate(texts)]
    columns = [
        f"props_{name}" for name in ("json", "event_title", "element_id", "x", "y")
    ]
    expected = [(text, *brute_force.extract_properties(text)) for text in texts]
    assert_same_rows(create_prepared_events_df(spark, rows).select(columns), expected)
