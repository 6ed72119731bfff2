"""End-to-end CLI tests from CSV ingestion to reports, checked against hand-calculated results."""

import pytest

from starmart import cli
from starmart.model import (
    BANDS,
    CREATURES,
    FACTS,
    GENERATIONS,
    STAGED_COLUMNS,
    STAGING,
    STATS,
)
from starmart.plans import reports
from starmart.queries import all_queries
from starmart.sources.snapshots import Snapshots
from starmart.sources.tables import read_star_schema
from starmart.sources.warehouse import Warehouse
from tests.support import (
    LOOKUPS,
    csv_body,
    fact,
    collect_sorted,
    make_staged_row,
    make_star_schema,
    write_tables,
)

# Synthetic data covering both sides of every band boundary, a duplicate, identical primary and
# secondary types, and a creature with two flags.
_COLUMNS = (
    "name",
    "type_1",
    "type_2",
    "hp",
    "attack",
    "speed",
    "base_stat_total",
    "height_m",
)
_CATALOGUE = [
    (
        "ana",
        "Grass",
        None,
        "55",
        "55",
        "55",
        "330",
        "0.70",
        "grow",
        {"is_baby": "True"},
    ),
    ("bru", "Grass", "Fire", "56", "55", "55", "331", "1.00", "grow;blaze", {}),
    ("cid", "Fire", None, "75", "75", "75", "450", "1.01", "blaze", {}),
    (
        "dov",
        "Water",
        None,
        "76",
        "75",
        "75",
        "451",
        None,
        "flow",
        {"hidden_ability": "flow"},
    ),
    (
        "eli",
        "Dragon",
        "Water",
        "80",
        "100",
        "100",
        "580",
        "2",
        "flow",
        {"is_legendary": "1"},
    ),
    (
        "fen",
        "Dragon",
        "Dragon",
        "81",
        "100",
        "100",
        "581",
        "4",
        None,
        {"generation": "Gen II"},
    ),
    ("bru", "Grass", "Fire", "56", "55", "55", "331", "1.00", "grow;blaze", {}),
    ("cid-x", "Fire", "Dragon", "100", "120", "100", "620", "1.70", "blaze", {}),
]

# Expected rows, in each report's output order.
EXPECTED = {
    "global_summary": [(8, 72.38, 79.38, 76.88, 76.88, 459.25)],
    "band_distribution": [
        ("Muy alto", 2, 600.5),
        ("Alto", 2, 515.5),
        ("Medio", 3, 370.67),
        ("Bajo", 1, 330.0),
    ],
    "power_by_type": [
        ("Dragon", 4, 590.5, 105.0, 100.0, 100.0),
        ("Water", 2, 515.5, 87.5, 87.5, 87.5),
        ("Fire", 4, 433.0, 76.25, 71.25, 71.25),
        ("Grass", 3, 330.67, 55.0, 55.0, 55.0),
    ],
    "power_by_generation": [
        (2, "Gen II", "South", 1, 581.0, 581, 581),
        (1, "Gen I", "North", 7, 441.86, 620, 330),
    ],
    "flag_category_summary": [
        ("Mitico", 1, 581.0, 581),
        ("Legendario", 1, 580.0, 580),
        ("Normal", 5, 436.6, 620),
        ("Bebe", 1, 330.0, 330),
    ],
    "above_average": [("cid-x", 620), ("fen", 581), ("eli", 580)],
    "top_per_generation": [
        ("Gen I", "cid-x", 620, 1),
        ("Gen I", "eli", 580, 2),
        ("Gen I", "dov", 451, 3),
        ("Gen I", "cid", 450, 4),
        ("Gen I", "bru", 331, 5),
        ("Gen I", "bru", 331, 5),
        ("Gen II", "fen", 581, 1),
    ],
    "type_ranking": [
        ("Dragon", 4, 590.5, 1),
        ("Water", 2, 515.5, 2),
        ("Fire", 4, 433.0, 3),
        ("Grass", 3, 330.67, 4),
    ],
    "top_abilities": [("blaze", 4), ("grow", 3), ("flow", 2)],
    "size_by_band": [
        ("Muy alto", 2, 2.85, None, 600.5),
        ("Alto", 2, 2.0, None, 515.5),
        ("Medio", 3, 1.0, None, 370.67),
        ("Bajo", 1, 0.7, None, 330.0),
    ],
    "top_with_types": [
        ("cid-x", "Fire", "Dragon", 620),
        ("fen", "Dragon", "Dragon", 581),
        ("eli", "Dragon", "Water", 580),
        ("dov", "Water", "Sin segundo tipo", 451),
        ("cid", "Fire", "Sin segundo tipo", 450),
        ("bru", "Grass", "Fire", 331),
        ("bru", "Grass", "Fire", 331),
        ("ana", "Grass", "Sin segundo tipo", 330),
    ],
    "type_summary": [("Dragon", 3, 87.0, 106.67, 100.0, 593.67, 620)],
    "generation_share": [("Gen I", 7, 87.5), ("Gen II", 1, 12.5)],
}


def generate_csv_lines():
    yield ",".join(STAGED_COLUMNS)
    for raw_id, (*values, abilities, overrides) in enumerate(_CATALOGUE, start=1):
        row = dict(zip(_COLUMNS, values), abilities=abilities, **overrides)
        row |= dict.fromkeys(STATS[2:], row["speed"])
        yield csv_body(
            make_staged_row(
                raw_id, is_mythical=str(row["name"] in ("eli", "fen")), **row
            )
        )
    yield csv_body(make_staged_row(9, hp="n/a"))


@pytest.fixture(scope="module")
def load_command(spark, tmp_path_factory):
    """Load the catalogue through the CLI and return the arguments used."""
    base_dir = tmp_path_factory.mktemp("delivery")
    (base_dir / "catalogue.csv").write_text("\n".join(generate_csv_lines()))
    seeds_dir = write_tables(
        base_dir, {table: LOOKUPS[table] for table in (GENERATIONS, BANDS)}
    )
    command = [
        "load",
        f"{base_dir}/*.csv",
        f"{base_dir}/warehouse",
        "--seeds",
        seeds_dir,
    ]
    cli.main(command)
    return command


@pytest.fixture(scope="module")
def loaded(spark, load_command):
    return Warehouse(spark, load_command[2])


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(loaded, name):
    assert reports.REPORTS[name](loaded.star()).collect() == EXPECTED[name]
    assert collect_sorted(loaded.output("reports", name).read()) == sorted(
        EXPECTED[name]
    )


def test_cli_writes_single_vs_dual_type_report(spark, loaded, tmp_path):
    cli.main(
        ["report", "single_vs_dual_type", loaded.root, "--output", f"{tmp_path}/out"]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == [
        ("Doble tipo", 5, 488.6, 82.0),
        ("Un solo tipo", 3, 410.33, 68.33),
    ]


@pytest.mark.parametrize("name, creatures", [("dRaGoN", 3), (" Dragon", 0), (None, 0)])
def test_type_summary_always_returns_one_row(loaded, name, creatures):
    summary_df = reports.type_summary(loaded.star(), name)
    assert collect_sorted(summary_df, "type_name", "creatures") == [(name, creatures)]


def test_habitats_are_imputed_after_model_build_and_audit(loaded):
    assert collect_sorted(loaded.read(STAGING), "habitat") == [("Desconocido",)] * 9
    assert collect_sorted(loaded.read(CREATURES), "habitat") == [(None,)] * 8
    assert (
        dict(loaded.output("audit", "scorecard").read().collect())["blank_habitat"] == 9
    )


def test_rejected_and_successful_reloads_preserve_model_data(loaded, load_command):
    initial_paths = loaded.published()[CREATURES]
    initial_rows = collect_sorted(loaded.read(CREATURES))
    with pytest.raises(SystemExit, match="row 9 breaks hp:not_convertible"):
        cli.main([*load_command, "--strict"])
    assert loaded.published()[CREATURES] == initial_paths

    cli.main(load_command)
    assert loaded.published()[CREATURES] != initial_paths
    assert collect_sorted(loaded.read(CREATURES)) == initial_rows


def test_type_ranking_ties_means_equal_to_two_decimals(spark):
    totals = {1: [401] + [400] * 299, 2: [401] + [400] * 249, 3: [399]}
    pairs = ((type_id, total) for type_id in totals for total in totals[type_id])
    facts = [
        fact(i, type_1_id=t, stat_total=total) for i, (t, total) in enumerate(pairs)
    ]
    ranking_df = reports.type_ranking(make_star_schema(spark, {FACTS: facts}))
    assert collect_sorted(ranking_df, "type_rank", "type_name") == [
        (1, "Ember"),
        (1, "Moss"),
        (3, "Dragon"),
    ]


@pytest.mark.parametrize(
    "name", ["power_by_type", "power_by_generation", "type_summary"]
)
def test_sql_reports_do_not_unpersist_cached_input(spark, sample_dir, name):
    star = read_star_schema(spark, sample_dir)
    facts_df = star[FACTS].cache()
    try:
        reports.REPORTS[name](star)
        assert facts_df.storageLevel.useMemory
    finally:
        facts_df.unpersist()


def test_rerun_replaces_previous_reports(spark, tmp_path):
    for facts in ([fact(1), fact(2)], [fact(1)]):
        reports.write_reports(make_star_schema(spark, {FACTS: facts}), str(tmp_path))
    assert Snapshots(spark, f"{tmp_path}/global_summary").read().first().creatures == 1


def test_rerun_replaces_previous_export(spark, sample_dir, empty_dir, tmp_path):
    for data_dir, is_empty in ((sample_dir, False), (empty_dir, True)):
        all_queries()["creature_wide_export"](spark, data_dir, folder=str(tmp_path))
        assert Snapshots(spark, str(tmp_path)).read().isEmpty() == is_empty


def test_cli_lists_and_runs_queries_by_name(spark, sample_dir, capsys):
    cli.main(["list"])
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert listed_queries == [
        [name, query.__doc__] for name, query in all_queries().items()
    ]
    cli.main(["run", "power_by_type", sample_dir])
    assert "Dragon" in capsys.readouterr().out
