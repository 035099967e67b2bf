-- include: field_changes
