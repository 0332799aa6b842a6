from dataproof.cli import main

main()
