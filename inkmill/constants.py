"""Digit image format constants and settings shared by producers and trainers."""

# Image shape. Pixels are stored in row-major order; 0 is background and 255 is foreground.
HEIGHT = 28
WIDTH = 28
N_PIXELS = HEIGHT * WIDTH

# Mean and standard deviation of handwritten-digit pixels scaled to [0, 1].
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081

# Class labels included in macro averages, even if absent from the data.
DIGITS = tuple(range(10))

# Micro-batch interval of the message stream.
BATCH_SECONDS = 2

TRAIN = "train"
TEST = "test"
