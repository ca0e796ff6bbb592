import shlex

import pytest

from assaylake import queries
from assaylake.cli import main
from tests.awkward import HEADER


@pytest.fixture
def run(spark, capsys):
    def run_cli(command, exit_code=0):
        assert main(shlex.split(command)) == exit_code
        captured = capsys.readouterr()
        return (captured.out + captured.err).replace(" ", "")

    return run_cli


def test_pipeline_runs_end_to_end_from_csv_to_query_results(run, tmp_path):
    # Synthetic patient data.
    records = [
        f"{n % 3},F,40,Urée Sanguine,{n},Urgence,0{n}/03/2024" for n in range(1, 8)
    ]
    (tmp_path / "export.csv").write_bytes(
        "\n".join([HEADER, *records]).encode("latin-1")
    )
    raw_arg, cleaned_arg, warehouse_arg, data_arg = (
        f"--{name} {tmp_path}/{name}"
        for name in ("raw", "cleaned", "warehouse", "data")
    )

    run(f"ingest --files {tmp_path}/export.csv {raw_arg}")
    assert "lignes_sortie=7" in run(
        f"clean {raw_arg} {cleaned_arg} --map {tmp_path}/map"
    )
    run(f"warehouse {cleaned_arg} {warehouse_arg}")
    run(f"catalogue {warehouse_arg}")
    assert "|v_lineage|9|" in run(f"export {warehouse_arg} --out {tmp_path}/bi")
    assert "|Biochimie|" in run(
        f"sql 'SELECT max(categorie) FROM V_DASHBOARD' {warehouse_arg}"
    )
    assert "|URGENCE|3|" in run(f"ask 'Patients par service' {warehouse_arg}")

    for _ in range(2):
        assert "|UréeSanguin|Nouveau|Normal|5|3|" in run(
            f"restate avril {cleaned_arg} {warehouse_arg}"
        )
        run(f"archive {cleaned_arg} {data_arg} --loaded-at 2024-04-01")
    assert "|UréeSanguin|7|" in run(
        f"query top_tests_by_volume {data_arg} --set limit=1"
    )
    assert "|F|40|3|" in run(f"query stream_patient_dimension_upsert {data_arg}")


def test_failures_print_descriptive_errors(run, tmp_path):
    assert "nowhere" in run(
        f"ingest --files {tmp_path}/nowhere --raw {tmp_path}/raw", exit_code=1
    )
    assert "noquery" in run(f"query unknown --data {tmp_path}", exit_code=1)
    assert "['year']" in run(
        f"query service_volume_in_year --data {tmp_path} --set a=1", exit_code=1
    )


def test_every_query_is_listed_with_its_description(run):
    lines = run("list").splitlines()
    assert len(lines) == len(queries.get_query_registry())
    assert all(line.endswith(".") for line in lines)
