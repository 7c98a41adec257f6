"""Run plans: resumable pipelines that span multiple layers."""
