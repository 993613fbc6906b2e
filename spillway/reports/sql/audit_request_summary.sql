-- Every audit row's request parameters reduced to the kept keys, as JSON text.
SELECT
  event_id,
  request_id,
  '{' || concat_ws(',',
    CASE WHEN map_contains(request_params, 'path') THEN '"path":' || coalesce(CAST(to_json(request_params['path']) AS VARCHAR), 'null') END,
    CASE WHEN map_contains(request_params, 'name') THEN '"name":' || coalesce(CAST(to_json(request_params['name']) AS VARCHAR), 'null') END,
    CASE WHEN map_contains(request_params, 'full_name_arg') THEN '"full_name_arg":' || coalesce(CAST(to_json(request_params['full_name_arg']) AS VARCHAR), 'null') END,
    CASE WHEN map_contains(request_params, 'securable_type') THEN '"securable_type":' || coalesce(CAST(to_json(request_params['securable_type']) AS VARCHAR), 'null') END,
    CASE WHEN map_contains(request_params, 'operation') THEN '"operation":' || coalesce(CAST(to_json(request_params['operation']) AS VARCHAR), 'null') END
  ) || '}' AS request_summary
FROM audit_log
