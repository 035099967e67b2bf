"""Schemas of the lake's system tables: catalog, ledger, landing zone, logs and topics."""

SCHEMAS = {
    "cat_sources": """
        nid bigint, sname string, source_type string, business_name string, business_desc string,
        base_dir string, hierarchy_name string""",
    "cat_entities": """
        nid bigint, source_nid bigint, sname string, entity_type string, business_name string,
        business_desc string, full_name string, stored_format string, group_names array<string>""",
    "cat_fields": """
        nid bigint, entity_nid bigint, sname string, business_name string, business_desc string,
        technical_desc string, data_type string, field_position int""",
    "field_relations": "parent_field_nid bigint, child_field_nid bigint, relation_info string",
    "cat_properties": "owner_nid bigint, prop_scope string, prop_name string, prop_value string",
    "feed_properties": "owner_nid bigint, prop_scope string, prop_name string, prop_value string",
    "cat_roles": "role_name string, access_mask bigint",
    "metadata_edits": """
        edit_seq bigint, object_level string, nid bigint, attr_name string, new_value string,
        edited_at timestamp_ntz""",
    "applied_edits": "edit_seq bigint, object_level string, nid bigint, attr_name string, new_value string",
    "field_audit": "edit_seq bigint, nid bigint, attr_name string, old_value string, new_value string",
    "discovered_schemas": """
        scan_id bigint, db_schema string, source_nid bigint,
        discovered_entities array<struct<
            entity_name: string, checked: boolean,
            discovered_fields: array<struct<field_name: string, checked: boolean, data_type: string>>>>""",
    "schema_history": """
        entity_nid bigint, delivery_key string, schema_version int, version_nid bigint, reloaded boolean,
        record_count bigint, order_size bigint, header_names array<string>, content_digest string, run_id string,
        refused_nids array<bigint>, rename_count int""",
    "table_versions": "first_nid bigint, version_nid bigint, schema_version int, first_key string, is_interim boolean",
    "work_orders": """
        order_id bigint, order_version bigint, load_type string, load_status string, load_time bigint,
        last_upd_time bigint, start_time bigint, end_time bigint, time_zone_offset bigint,
        entity_nid bigint, entity_name string, source_nid bigint, source_name string, source_type string,
        workflow_name string, delivery_id string, info_message string, order_size bigint,
        record_count bigint, good_count bigint, bad_count bigint, ugly_count bigint, chaff_count bigint,
        expected_count bigint, order_props array<struct<prop_name: string, prop_value: string>>""",
    "landed_lines": "entity_nid bigint, delivery_key string, file_name string, line_no bigint, line_text string",
    "feed_blocks": "entity_nid bigint, delivery_key string, file_name string, block_no bigint, content binary",
    "log_lines": "file_path string, line_no bigint, line_text string, flushed_at timestamp_ntz",
    "topic_messages": """
        topic string, partition_no bigint, offset_no bigint, appended_at timestamp_ntz,
        msg_key binary, msg_value binary""",
}

# Key columns that identify a delivery, a file and a line in the landing zone.
DELIVERY_KEY_COLUMNS = ["entity_nid", "delivery_key"]
FILE_KEY_COLUMNS = [*DELIVERY_KEY_COLUMNS, "file_name"]
LINE_KEY_COLUMNS = [*FILE_KEY_COLUMNS, "line_no"]

# Key columns that identify a broker message.
MESSAGE_KEY_COLUMNS = ["topic", "partition_no", "offset_no"]
