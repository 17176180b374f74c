${export_as_read}
