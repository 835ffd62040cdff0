import re
from importlib import resources


def test_readme_python_examples_run(spark, small_sample, folder):
    readme = (resources.files("tallygate.llm") / "README.md").read_text()
    namespace = dict(spark=spark, tables_dir=small_sample, output_dir=folder.path)
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert namespace["shards"].documents().count() == namespace["clean"].count() > 0
