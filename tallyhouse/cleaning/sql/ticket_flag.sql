SELECT ingest_seq, ticket_text, has_ticket FROM typed_responses
