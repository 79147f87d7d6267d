{{shotmap_payloads}}
