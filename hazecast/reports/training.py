"""Training and explanation documents for a fleet-wide model."""

import json
from collections.abc import Mapping
from typing import Any


def _to_json(document: Mapping[str, Any]) -> str:
    return json.dumps(document, indent=2, sort_keys=True) + "\n"


def build_explanation_documents(
    model_name: str, summary: Mapping[str, Any]
) -> dict[str, str]:
    """Return the explanation summary and feature importance ranking of a fleet-wide model, keyed by file name."""
    return {
        "explanation_summary.json": _to_json({"model_name": model_name, **summary}),
        "feature_importance.json": _to_json(
            {"model_name": model_name, "top_features": summary["top_features"]}
        ),
    }


def build_training_documents(metadata: Mapping[str, Any]) -> dict[str, str]:
    """Return the metadata, report and explanation documents of a fleet-wide training run, keyed by file name."""
    explanation = metadata["explanation"]
    report_lines = [
        f"# Training of {metadata['trained_at']}",
        "",
        f"- Selected: {metadata['model_name']}",
        f"- Rows: {metadata['training_rows']}, of which the last {metadata['test_rows']} are held out",
        f"- Weather columns left out: {', '.join(metadata['excluded_feature_columns']) or 'none'}",
        "",
        "## Candidates on the holdout",
        "",
        "| candidate | rmse | mae | r2 |",
        "| --- | --- | --- | --- |",
        *(
            "| {candidate} | {rmse:.4f} | {mae:.4f} | {r2:.4f} |".format(**row)
            for row in metadata["candidate_metrics"]
        ),
        "",
        f"## Most important features ({explanation['method']})",
        "",
        *(
            "- {feature}: {importance:.4f}".format(**row)
            for row in explanation["top_features"]
        ),
    ]
    provenance = {
        "computed_at": metadata["trained_at"],
        "model_version": metadata["model_version"],
        "metrics": next(
            row
            for row in metadata["candidate_metrics"]
            if row["candidate"] == metadata["model_name"]
        ),
        "feature_columns": metadata["feature_columns"],
    }
    return {
        "metadata.json": _to_json(metadata),
        "training_report.md": "\n".join(report_lines) + "\n",
        **build_explanation_documents(metadata["model_name"], explanation | provenance),
    }
