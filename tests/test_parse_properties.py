import json

import brute
from helpers import messages
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.parse import parse_sales

FIELDS = [name for name, _ in brute.SALES]
values = st.one_of(
    st.none(), st.booleans(),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
    st.integers(min_value=-5, max_value=5),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=6),
    st.sampled_from(["2025-12-01 10:00:00", "2025-12-01 10:00:00.5", "2025-12-01 10:00:00.1234567",
                     "2025-02-30 10:00:00", "2025-12-01T10:00:00", "12"]),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), st.integers(), max_size=1),
)
payloads = st.dictionaries(st.sampled_from(FIELDS + ["note", "Sales_Id"]), values, max_size=10)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads, min_size=1, max_size=25))
def test_parser_matches_row_by_row_rules(spark, batch):
    # Made-up payloads with every JSON type in every field.
    texts = [json.dumps(p) for p in batch]
    got = parse_sales(messages(spark, texts)).orderBy("offset").collect()
    assert len(got) == len(batch)
    for row, text in zip(got, texts):
        doc = brute.doc_of(text.encode())
        for name, kind in brute.SALES:
            assert getattr(row, name) == brute.get(doc, name, kind), (name, text)
