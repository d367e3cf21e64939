SELECT * FROM $star_panels
