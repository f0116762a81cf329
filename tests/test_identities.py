"""Test partner identity resolution. All names and documents are synthetic."""

from collections import defaultdict
from random import Random

from firmlake.analytics.identities import resolve_persons
from firmlake.models import staging
from firmlake.queries import networks
from firmlake.queries.staging import stg_partners
from tests.compare import assert_tables_equal
from tests.tables import partner, make_in_memory_reader


def resolve(spark, people: list[list[tuple]]) -> dict:
    """Resolve (document, name, optional age band) rows and assert that each list maps to its own person ID."""
    rows = [
        partner(
            f"{person_idx}-{variant_idx}",
            document,
            nome_socio=name,
            faixa_etaria=[*age_band, "4"][0],
        )
        for person_idx, variants in enumerate(people)
        for variant_idx, (document, name, *age_band) in enumerate(variants)
    ]
    resolved_df = resolve_persons(
        staging.PARTNERS.build(make_in_memory_reader(spark, socios=rows)("socios"))
    )
    actual = defaultdict(set)
    expected = defaultdict(set)
    rows_by_key = {row.cnpj_basico: row for row in resolved_df.collect()}
    for key, row in rows_by_key.items():
        actual[row.person_id].add((key, row.nome_socio))
        expected[key.partition("-")[0]].add((key, row.nome_socio))
    assert len(rows_by_key) == len(rows)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )
    return rows_by_key


def with_document(document: str | None, *names: str | None) -> list[tuple]:
    return [(document, name) for name in names]


def test_name_variants_resolve_to_one_person(spark):
    names = [
        "JOÃO CÉSAR DIAS MELO",
        "joao cesar dias melo\\",
        "JOÃO C. D. MELO",
        "JOAO CES",
    ]
    names += ["JOÃO CÉSAR D. MELO", "JOÃO CÉSAR DIAS ME", "JOÃO C. DIAS MEL"]
    names += ["JOÃO CÉSAR DIAS MELO " * 200 + "JO"]
    rows = resolve(spark, [with_document("1", *names)])
    assert {row.person_name for row in rows.values()} == {"JOAO CESAR DIAS MELO"}


def test_distinct_people_and_ambiguous_names_are_not_merged(spark):
    people = [
        with_document("1", "ANA MARIA LIMA", "ANA MARIA LI"),
        with_document("1", "ANA MARTA LIMA"),
        with_document("1", "ANA M. LIMA", "ANA M LIMA"),
        with_document("1", "ANA MAR"),
        with_document("1", "BIA MELO"),
        with_document("2", "ANA MARIA LIMA", "ANA M. LIMA"),
    ]
    resolve(spark, people)


def test_separates_generations_and_matches_unambiguous_first_initials(spark):
    people = [
        [("1", "JOSE DA SILVA", "8"), ("1", "JOSE DA SILVA", "9")],
        [("1", "JOSE DA SILVA JUNIOR", "3")],
        [("2", "A. MARIA LIMA"), ("2", "ANA MARIA LIMA"), ("2", "ANA M. LIMA", None)],
        *(
            [row]
            for row in with_document(
                "3", "A. MARIA LIMA", "ANA MARIA LIMA", "ADA MARIA LIMA"
            )
        ),
    ]
    resolve(spark, people)


def test_incomplete_rows_match_only_a_unique_candidate(spark):
    people = [
        [("1", "RUI PAZ"), ("1", None), (None, "Rui Paz")],
        [("2", "EVA LUZ")],
        [("2", "IVO REIS")],
        [("3", "EVA LUZ")],
        [("2", None)],
        [(" ", "EVA LUZ")],
        [(None, None)],
        [(None, None)],
    ]
    rows = resolve(spark, people)
    matched_by = [rows[key].matched_by for key in ("0-0", "0-1", "0-2", "4-0")]
    assert matched_by == ["document_and_name", "document", "name", "nothing"]


def test_resolves_synthetic_people_despite_document_collisions(spark):
    rng = Random(3)

    def generate_person_records() -> list[tuple]:
        first = rng.choice(["ANA", "JOSÉ", "LUÍS"])
        middle, last = ("".join(rng.choices("BCDFGLMNPRSTÃÉ", k=9)) for _ in range(2))
        full = f"{first} {middle} {last}"
        variants = [
            full.lower(),
            full.replace("É", "E"),
            full[:-2],
            f"{first} {middle[0]}. {last}",
        ]
        return with_document(str(rng.randrange(20)), full, *rng.sample(variants, 2))

    resolve(spark, [generate_person_records() for _ in range(300)])


def test_every_individual_row_is_resolved_once(spark, dirty_dir):
    resolved_df = networks.resolve_partner_identities(spark, str(dirty_dir))
    individuals_df = stg_partners(spark, str(dirty_dir)).filter("cod_tipo_socio = '2'")
    key_cols = staging.PARTNERS.key
    assert_tables_equal(
        resolved_df.dropna(subset="person_id").select(*key_cols),
        individuals_df.select(*key_cols),
    )
