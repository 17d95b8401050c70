SELECT input_data FROM $training_examples
