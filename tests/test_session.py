import zipfile
from pathlib import Path

from tessera import session


class RecordingContext:
    """Stands in for a Spark context whose shared folder is remote."""

    applicationId = "app-remote-folder"

    def __init__(self):
        self.files = []

    def addPyFile(self, path):
        self.files.append(path)


class RemoteSession:
    def __init__(self):
        self.sparkContext = RecordingContext()


def test_package_reaches_workers_without_a_local_shared_folder(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    remote = RemoteSession()
    session.ship_package(remote)
    session.ship_package(remote)
    assert len(remote.sparkContext.files) == 1
    archive = Path(remote.sparkContext.files[0])
    assert archive.is_absolute() and archive.is_file()
    assert "tessera/session.py" in zipfile.ZipFile(archive).namelist()
    assert list(tmp_path.iterdir()) == []
