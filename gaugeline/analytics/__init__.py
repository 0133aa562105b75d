"""Statistics over readings. Unless noted, inputs have one value per series and timestamp."""
