import re
from pathlib import Path

from tallygate.refresh.publication import Publication
from tallygate.sources.tables import Tables

README = Path(__file__).parents[1] / "README.md"


def test_readme_python_examples_run(spark, small_sample, folder):
    inbox = folder / "inbox"
    output = folder / "output"
    Tables(spark, small_sample).deliveries.write.parquet(inbox.path)
    namespace = dict(
        spark=spark,
        tables_dir=small_sample,
        inbox_dir=inbox.path,
        output_dir=output.path,
    )
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    assert not namespace["live"].read().isEmpty()
    assert len(Publication.current(output).log().first().quality_checks) == 9
