SELECT dataset, stage, score FROM dataset_health
