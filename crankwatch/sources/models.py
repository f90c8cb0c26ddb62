"""Versioned storage for fitted models, as small, portable JSON files."""

import dataclasses
import json
from typing import Any, TypeVar

from crankwatch.sources.commits import CommitLog

Model = TypeVar("Model")

_MODEL_FILE = "model.json"


class ModelStore:
    """Stores a dataclass whose fields are numbers, strings, lists or nested dataclasses."""

    def __init__(self, commits: CommitLog) -> None:
        self.commits = commits

    def save(self, model: Any) -> "ModelStore":
        model_json = json.dumps(dataclasses.asdict(model), indent=2)
        commits = self.commits
        commits.commit(
            lambda commit_no: commits.folder_of(commit_no).write_text(
                _MODEL_FILE, model_json
            ),
            full=True,
        )
        return self

    def load(self, kind: type[Model]) -> Model:
        """Load the latest model version as an instance of ``kind``."""
        return _deserialize(
            kind, json.loads(self.commits.latest().read_text(_MODEL_FILE))
        )


def _deserialize(kind: Any, value: Any) -> Any:
    if not dataclasses.is_dataclass(kind):
        return value
    return kind(
        *(
            _deserialize(field.type, value[field.name])
            for field in dataclasses.fields(kind)
        )
    )
