SELECT id, firstName, lastName, maidenName, age, gender, email, phone, username, birthDate, image, bloodGroup,
  height, weight, eyeColor, doc_id, modified_at
FROM latest_users
