"""The recurrent yield regressor: one LSTM layer and a linear output, trained with Adam on a
mean-absolute-error loss as a data-parallel Spark job, and scored with Arrow batches."""
