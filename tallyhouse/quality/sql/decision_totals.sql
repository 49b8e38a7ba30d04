SELECT decision, sum(records)::BIGINT AS records FROM cleaning_ledger GROUP BY decision
