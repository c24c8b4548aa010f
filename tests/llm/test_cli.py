import pyarrow.parquet as pq
import pytest

from playmart.llm.cli import main
from tests.llm.support import read_table_rows


@pytest.mark.usefixtures("spark")
def test_query_writes_one_row_per_document(tiny_dir, tmp_path):
    main(["document_quality", "--data", tiny_dir, "--output", str(tmp_path / "scores")])
    assert len(pq.read_table(tmp_path / "scores")) == len(
        read_table_rows(tiny_dir, "documents", "doc_id")
    )
