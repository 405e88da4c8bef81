import pytest

from entityframe.functions.names import (
    ROSTER_KEY_CANDIDATES, entity_table_name, first_occurrences, prefixed_name, quote_identifier, resolve_key,
    sql_names,
)


def test_prefix_strips_repeats_and_is_idempotent():
    assert prefixed_name("allergies", "allergies_allergies_START") == "allergies_START"
    assert prefixed_name("allergies", "START") == "allergies_START"
    once = prefixed_name("claims_transactions", "AMOUNT")
    assert prefixed_name("claims_transactions", once) == once


def test_prefix_keeps_key_names_exact_case():
    for k in ("patient_id", "id", "patient", "Id", "PATIENT", "PATIENTID"):
        assert prefixed_name("t", k) == k
    assert prefixed_name("t", "Patient") == "t_Patient"


def test_two_word_table_name():
    assert prefixed_name("payer_transitions", "payer_transitions_payer_transitions_PAYER") == "payer_transitions_PAYER"


def test_key_resolution_order():
    assert resolve_key(["Id", "PATIENT"]) == "PATIENT"
    assert resolve_key(["Id", "PATIENT"], ROSTER_KEY_CANDIDATES) == "Id"
    assert resolve_key(["a", "b"]) is None
    assert resolve_key(["id", "Id"]) == "id"


def test_sql_names_replace_and_collide():
    assert sql_names(["a-b", "c d", "e.f", "G"]) == ["a_b", "c_d", "e_f", "G"]
    with pytest.raises(ValueError, match="a-b"):
        sql_names(["a-b", "a.b"])


def test_identifier_quoting_and_table_name():
    assert quote_identifier("plain_1") == "plain_1"
    assert quote_identifier("1st") == '"1st"'
    assert entity_table_name("e83f-1b3 x") == "patient_e83f_1b3_x"


def test_first_occurrences():
    got = first_occurrences([("PATIENT", "allergies"), ("x", "a"), ("PATIENT", "conditions")])
    assert got == [("PATIENT", "allergies"), ("x", "a")]
