SELECT hcpcs_cd, short_description FROM {{stream_generated_descriptions}}
