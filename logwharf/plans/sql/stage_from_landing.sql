SELECT parsed_message AS log_text FROM landing_rows WHERE parsed_message <> ''
