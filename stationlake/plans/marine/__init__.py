"""Jobs for the buoy and airport networks."""
