SELECT patient_id, patient_name, dob, gender FROM clean_patients
