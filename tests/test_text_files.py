"""The four stages as commands on plain text files."""

import golden
import pytest

from climgap.__main__ import main


def _write(folder, end="\n", stations=golden.STATIONS, files=golden.FILES):
    folder.mkdir()
    (folder / "stations.csv").write_bytes("".join(s + end for s in stations).encode())
    for name, lines in files.items():
        (folder / name).write_bytes("".join(x + end for x in lines).encode())
    return str(folder / "stations.csv"), [str(folder / name) for name in files]


def _run(stations, readings, out):
    main(["stage-join", stations, *readings, f"{out}/joined"])
    main(["stage-means", f"{out}/joined", f"{out}/means"])
    main(["stage-extremes", f"{out}/means", f"{out}/extremes"])
    main(["stage-sort", f"{out}/extremes", f"{out}/report"])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_worked_example_from_text(spark, tmp_path, end):
    stations, readings = _write(tmp_path / "in", end)
    _run(stations, readings[::-1], tmp_path)
    files = list((tmp_path / "report").glob("part-*"))
    assert len(files) == 1
    assert [line.split("\t")[0] for line in files[0].read_text().splitlines()] == ["HI", "CA", "MN"]
    with pytest.raises(Exception, match="(?i)exists"):
        main(["stage-extremes", f"{tmp_path}/means", f"{tmp_path}/extremes"])


def test_spaces_in_states_and_malformed_lines(spark, tmp_path):
    # Made up for the test: two states with a space, and a line cut short.
    stations, readings = _write(tmp_path / "in", stations=["100001,9,A,US, CA,1,1", "100002,9,B,US,N Y,1,1", "100003,9,C,US,CA,1,1"], files={
        "2006.txt": [golden.reading(s, "20060101", t, "24") for s, t in (("100001", "40.0"), ("100002", "50.0"), ("100003", "60.0"))],
        "2007.txt": ["100001 99999  2007"]})
    _run(stations, readings, tmp_path)
    states = {r.value.split("\t")[0] for r in spark.read.text(f"{tmp_path}/report").collect()}
    assert states == {" CA", "N Y", "CA"}
    bad = spark.read.parquet(f"{tmp_path}/joined-quarantine/typed/part=malformed").collect()
    assert [(r.file_name, r.line, r.reason) for r in bad] == [("2007.txt", "100001 99999  2007", "short")]
    assert not (tmp_path / "joined-quarantine/typed/part=data").exists()


def test_wrong_number_of_paths_fails():
    with pytest.raises(SystemExit):
        main(["stage-join", "stations.csv", "out"])
