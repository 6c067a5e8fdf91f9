SELECT horizon, arg_max(model_name, version) AS model_name, max(version) AS version, arg_max(run_id, version) AS run_id,
       arg_max(artifact_path, version) AS artifact_path, arg_max(feature_columns, version) AS feature_columns
FROM model_registry WHERE artifact_path IS NOT NULL GROUP BY horizon
